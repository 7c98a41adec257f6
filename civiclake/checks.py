"""Validation check results and reporting for stored layers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources.tables import local_table


class ValidationError(Exception):
    """A stored layer failed at least one check."""


@dataclass(frozen=True)
class Check:
    """A comparison of an expected and an actual count, with an optional detail message."""

    name: str
    expected: int
    actual: int
    detail: str | None = None

    @property
    def passed(self) -> bool:
        return self.actual == self.expected

    def __str__(self) -> str:
        detail = f" ({self.detail})" if self.detail else ""
        return f"{self.name}: expected {self.expected}, found {self.actual}{detail}"


def build_check_report(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, followed by an `all` summary row with the failure count."""
    summary = Check("all", 0, sum(not check.passed for check in checks))
    return local_table(
        spark,
        [
            (c.name, c.expected, c.actual, c.passed, c.detail)
            for c in (*checks, summary)
        ],
        "check_name string, expected bigint, actual bigint, passed boolean, detail string",
    )


def require_passed(layer: str, checks: Sequence[Check]) -> None:
    """Raise a `ValidationError` listing the failed checks, if there are any."""
    if failures := [str(check) for check in checks if not check.passed]:
        raise ValidationError(f"{layer} failed validation: {'; '.join(failures)}")
