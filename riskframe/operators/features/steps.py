"""Fitted transform steps. Each stores its parameters and generates a SQL column expression."""

import math
from dataclasses import asdict, dataclass

from riskframe.functions.calendar import calendar_fields
from riskframe.functions.numeric import clip, clipped_log1p
from riskframe.functions.sql import array_of, is_in, literal

MISSING, OTHER = "__missing__", "__other__"


class Step:
    """Base class for a step in a feature's transform chain."""

    def sql(self, value: str) -> str:
        raise NotImplementedError

    def to_json(self) -> dict:
        return {"step": type(self).__name__, **asdict(self)}

    @staticmethod
    def from_json(spec: dict) -> "Step":
        step_classes = {
            step_class.__name__: step_class for step_class in Step.__subclasses__()
        }
        return step_classes[spec["step"]](
            **{k: v for k, v in spec.items() if k != "step"}
        )


@dataclass(frozen=True)
class Fill(Step):
    """Replace numeric nulls with a constant."""

    value: float

    def sql(self, value: str) -> str:
        return f"coalesce(double({value}), {literal(self.value)})"


@dataclass(frozen=True)
class IsMissing(Step):
    """Missing value indicator: 1 if the value is null, otherwise 0."""

    def sql(self, value: str) -> str:
        return f"int({value} IS NULL)"


@dataclass(frozen=True)
class Clip(Step):
    """Clip values to the range ``[low, high]``."""

    low: float
    high: float

    def sql(self, value: str) -> str:
        return clip(value, self.low, self.high)

    def __call__(self, value: float) -> float:
        return min(max(value, self.low), self.high)


@dataclass(frozen=True)
class Log1p(Step):
    """Apply ``log(1 + x)`` to reduce right skew, treating negative values as 0."""

    def sql(self, value: str) -> str:
        return clipped_log1p(value)

    def __call__(self, value: float) -> float:
        return math.log1p(max(value, 0.0))


@dataclass(frozen=True)
class Scale(Step):
    """Centre and scale values. If fitted without training values, ``centre`` is None and the result is null."""

    centre: float | None
    spread: float

    def sql(self, value: str) -> str:
        return f"(({value} - {literal(self.centre)}) / {literal(self.spread)})"

    def __call__(self, value: float) -> float:
        return (value - self.centre) / self.spread


@dataclass(frozen=True)
class NumberToString(Step):
    """Cast a numeric category to a canonical string, so that 4 in a table matches 4.0 in a request."""

    def sql(self, value: str) -> str:
        as_bigint = f"try_cast({value} AS bigint)"
        return f"if({value} = {as_bigint}, string({as_bigint}), string({value}))"


@dataclass(frozen=True)
class FillMissingCategory(Step):
    """Replace nulls with a placeholder category."""

    token: str = MISSING

    def sql(self, value: str) -> str:
        return f"coalesce(string({value}), {literal(self.token)})"


@dataclass(frozen=True)
class KeepFrequent(Step):
    """Map every category not in ``kept``, including unseen ones, to ``OTHER``."""

    kept: list[str]

    def sql(self, value: str) -> str:
        return f"if({is_in(f'string({value})', self.kept)}, string({value}), '{OTHER}')"


@dataclass(frozen=True)
class EncodeYesNo(Step):
    """Encode Y as 1, N as 0, and anything else as a neutral 0.5."""

    def sql(self, value: str) -> str:
        return f"CASE string({value}) WHEN 'Y' THEN 1D WHEN 'N' THEN 0D ELSE 0.5D END"


@dataclass(frozen=True)
class OneHot(Step):
    """Encode a category as an array with one indicator per level. Unknown categories are all zeros."""

    levels: list[str]

    def sql(self, value: str) -> str:
        indicators = (
            f"int({FillMissingCategory().sql(value)} = {literal(level)})"
            for level in self.levels
        )
        return f"CAST({array_of(indicators)} AS array<int>)"


@dataclass(frozen=True)
class HashBuckets(Step):
    """Encode a category as an array with one indicator per MD5 hash bucket. Requires no fitting."""

    bits: int = 3

    @property
    def levels(self) -> list[str]:
        return [str(bucket) for bucket in range(2**self.bits)]

    def bucket(self, value: str) -> str:
        """Return SQL for the digest modulo the bucket count, which depends only on the trailing hex digits."""
        return f"int(bigint(conv(right(md5({FillMissingCategory().sql(value)}), 8), 16, 10)) % {2**self.bits})"

    def indicators(self, bucket: str) -> str:
        return array_of(f"int({bucket} = {level})" for level in self.levels)

    def sql(self, value: str) -> str:
        return self.indicators(self.bucket(value))


@dataclass(frozen=True)
class CalendarField(Step):
    """Extract one calendar feature from a timestamp."""

    field: str

    def sql(self, value: str) -> str:
        return calendar_fields(value)[self.field]


@dataclass(frozen=True)
class Codes(Step):
    """Encode categories as numbers. There can be millions, so the codes are joined from a lookup table.

    The step's input is the joined code. If ``folds`` is set, that is an array: the out-of-fold code
    for each fold, followed by the code fitted on all training rows.
    """

    unseen: float | None
    folds: int = 0

    def sql(self, value: str, fold: str = "NULL") -> str:
        if not self.folds:
            return f"coalesce({value}, {literal(self.unseen)})"
        return f"if({value} IS NULL, {literal(self.unseen)}, {value}[coalesce({fold}, {self.folds})])"
