"""Base classes for data quality checks: named rules that find violations in a table."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame

from dataproof.functions.values import is_true

ERROR = "ERROR"
WARN = "WARN"
DIMENSIONS = (
    "timeliness",
    "completeness",
    "accuracy",
    "validity",
    "consistency",
    "uniqueness",
)


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """A rule in one of the six `DIMENSIONS`. A failure blocks writes unless severity is `WARN`.

    `details` describes the rule and is copied into the metadata of its results.
    """

    name: str
    dimension: str
    severity: str = ERROR
    details: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.dimension not in DIMENSIONS:
            raise ValueError(
                f"The dimension must be one of {DIMENSIONS}, not {self.dimension!r}."
            )
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"The severity must be {ERROR} or {WARN}, not {self.severity!r}."
            )

    def named(self, name: str) -> Self:
        """Return a copy of this check with the given name."""
        return replace(self, name=name)

    def as_warning(self) -> Self:
        """Return a copy of this check that reports failures without blocking writes."""
        return replace(self, severity=WARN)

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the violations in `df`, or an empty DataFrame if the check passes."""


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """A rule evaluated independently on each row. Any number of row checks can share one scan."""

    condition: Callable[[DataFrame], Column]

    def fails(self, df: DataFrame) -> Column:
        """Return a boolean column that is true for failing rows. A null condition passes."""
        return is_true(self.condition(df))

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing rows."""
        return df.filter(self.condition(df))


@dataclass(frozen=True, kw_only=True)
class TableCheck(Check):
    """A rule evaluated across multiple rows or tables.

    Each violation counts as one failure, unless `weight` names a column with its failure count.
    If violations are distinct key values, `keys` names the columns that trace them back to rows.
    """

    find: Callable[[DataFrame], DataFrame]
    weight: str | None = None
    keys: tuple[str, ...] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing rows or keys."""
        return self.find(df)
