"""Load TOML settings by config type and version, and convert them to validated dataclasses."""

import tomllib
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path
from typing import TypeVar

from riskframe.errors import ConfigError

T = TypeVar("T")


def read_settings(config_type: str, version: str, root: str | None = None) -> dict:
    """Read ``<root>/<config_type>/<version>.toml``, falling back to the packaged versions."""
    packaged_dir = files("riskframe.config") / "versions"
    for config_dir in [Path(root), packaged_dir] if root else [packaged_dir]:
        path = config_dir / config_type / f"{version}.toml"
        if path.is_file():
            return tomllib.loads(path.read_text(encoding="utf-8"))
    raise ConfigError(f"no {config_type} settings of version {version!r}")


def record(record_cls: Callable[..., T], table: dict, **overrides: object) -> T:
    """Build a frozen dataclass from a TOML table. Raise ``ConfigError`` on unknown or missing keys."""
    kwargs = {
        key: tuple(v) if isinstance(v, list) else v
        for key, v in (table | overrides).items()
    }
    try:
        return record_cls(**kwargs)
    except TypeError as error:
        raise ConfigError(str(error)) from error
