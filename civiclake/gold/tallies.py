"""Additive measures: grouped counts and sums of Silver rows that roll up to a coarser grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"
_IS_RESOLVED = "resolution_time_hours IS NOT NULL"

# Count measures map to a predicate on Silver rows; sum measures map to the expression to sum.
COUNT_MEASURES = {
    "total_volume": "true",
    "closed_volume": "is_closed",
    "resolved_volume": _IS_RESOLVED,
    "closed_with_sla": "is_closed AND closed_date IS NOT NULL AND due_date IS NOT NULL",
    "within_sla_count": "is_closed AND closed_date <= due_date",
    "located_volume": _HAS_COORDINATES,
    "located_closed": f"{_HAS_COORDINATES} AND is_closed",
    "located_resolved": f"{_HAS_COORDINATES} AND {_IS_RESOLVED}",
}
SUM_MEASURES = {
    "hours": "resolution_time_hours",
    "located_hours": f"if({_HAS_COORDINATES}, resolution_time_hours, NULL)",
    "latitudes": f"if({_HAS_COORDINATES}, latitude, NULL)",
    "longitudes": f"if({_HAS_COORDINATES}, longitude, NULL)",
}


def aggregate_measures(
    df: DataFrame, keys: list[Column | str], *measures: str
) -> DataFrame:
    """Aggregate `total_volume` and `measures` by `keys`, from Silver or pre-aggregated rows."""
    return df.groupBy(*keys).agg(*build_agg_exprs(df, *measures))


def build_agg_exprs(df: DataFrame, *measures: str) -> list[Column]:
    """Build the aggregate expressions for `total_volume` and `measures` over `df`."""

    def build_agg_sql(name: str) -> str:
        if "total_volume" in df.columns:
            return f"sum({name})"
        return (
            f"sum({SUM_MEASURES[name]})"
            if name in SUM_MEASURES
            else f"count_if({COUNT_MEASURES[name]})"
        )

    return [
        F.expr(f"{build_agg_sql(name)} AS {name}")
        for name in ("total_volume", *measures)
    ]
