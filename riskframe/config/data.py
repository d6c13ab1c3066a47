"""Data contract for payments: schema, value constraints and time-based split settings."""

from dataclasses import dataclass
from typing import Self

from riskframe.config.loading import read_settings, record
from riskframe.errors import ConfigError
from riskframe.functions.numeric import is_out_of_range
from riskframe.functions.sql import is_in, quoted

COLUMN_TYPES = ("bigint", "double", "string", "timestamp_ntz")


@dataclass(frozen=True)
class ColumnRule:
    """A column's data type, maximum null rate and numeric constraints."""

    name: str
    type: str
    null_tolerance: float = 0.0
    minimum: float | None = None
    maximum: float | None = None
    values: tuple[float, ...] | None = None

    def __post_init__(self) -> None:
        if self.type not in COLUMN_TYPES:
            raise ConfigError(f"column {self.name}: type must be one of {COLUMN_TYPES}")
        if self.is_limited and not self.is_number:
            raise ConfigError(f"column {self.name}: only numbers can have a range")

    @property
    def is_number(self) -> bool:
        return self.type in ("bigint", "double")

    @property
    def is_limited(self) -> bool:
        return (self.minimum, self.maximum, self.values) != (None, None, None)

    @property
    def nullable(self) -> bool:
        return self.null_tolerance > 0

    def out_of_range(self, value: str) -> str:
        """Return a SQL predicate matching values outside this column's range or allowed set."""
        not_in_clause = f" OR NOT {is_in(value, self.values)}" if self.values else ""
        return f"({is_out_of_range(value, self.minimum, self.maximum)}{not_in_clause})"


@dataclass(frozen=True)
class DataContract:
    """Schema and constraints for the payments data. ``target`` is 1 for fraud and 0 otherwise."""

    version: str
    row_key: str
    target: str
    timestamp: str
    amount: str
    validation_days: int
    test_days: int
    missing_tokens: tuple[str, ...]
    columns: tuple[ColumnRule, ...]
    duplicate_key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        undeclared = {self.target, self.timestamp, self.amount, *self.duplicate_key} - {
            *self.names
        }
        if undeclared:
            raise ConfigError(
                f"the data contract names undeclared columns: {sorted(undeclared)}"
            )
        if min(self.validation_days, self.test_days) < 1:
            raise ConfigError(
                "the validation and test periods need at least one day each"
            )

    @classmethod
    def load(cls, version: str = "v1", root: str | None = None) -> Self:
        settings = read_settings("data", version, root)
        column_specs = settings.get("columns", {})
        columns = [
            record(ColumnRule, spec, name=name) for name, spec in column_specs.items()
        ]
        return record(cls, settings, version=version, columns=columns)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def feature_names(self) -> list[str]:
        """All declared column names except the target."""
        return [name for name in self.names if name != self.target]

    @property
    def schema(self) -> str:
        """The payment schema, including the row key, as a DDL string."""
        fields = [(self.row_key, "bigint"), *((c.name, c.type) for c in self.columns)]
        return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in fields)

    def column(self, name: str) -> ColumnRule:
        return self.columns[self.names.index(name)]
