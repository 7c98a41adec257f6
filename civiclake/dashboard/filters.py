"""Define dashboard filter sets and match rows against them.

A filter set has a list of districts, a list of complaint types and an inclusive creation date
range. Null and blank list entries are ignored; an empty list or a missing bound matches every row.
Complaint types match exactly. Filter values are passed as data, never interpolated into SQL.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import strip
from civiclake.functions.times import date_literal
from civiclake.operators.lookups import Lookup
from civiclake.schemas import DAY, DISTRICT
from civiclake.sources.tables import DASHBOARD_FILTERS, local_table

FILTER_ID = "filter_id"

# Blank entries are dropped from filter lists, so the empty string is safe to use as a wildcard.
_WILDCARD = ""
_NO_COLUMN = ""
_TYPE = "complaint_type"


@dataclass(frozen=True)
class FilterSet:
    """One user's selections in the filter bar."""

    districts: Sequence[int | None] | None = None
    complaint_types: Sequence[str | None] | None = None
    date_from: date | None = None
    date_to: date | None = None


class FilterSets:
    """A table of filter sets. Each `by_*` method emits a row per matching set, with `filter_id`.

    To avoid a cross join, the sets are indexed by the values they list, or by a wildcard if they
    list none. Each row is then joined to the index on both its own value and the wildcard.
    """

    def __init__(self, table: DataFrame):
        self._sets = table.select(
            FILTER_ID,
            _null_if_empty(F.array_compact("districts")).alias("_districts"),
            _null_if_empty(
                F.filter("complaint_types", lambda entry: strip(entry) != "")
            ).alias("_types"),
            F.col("date_from").alias("_from"),
            F.col("date_to").alias("_to"),
        )
        self.table = table

    @classmethod
    def of(cls, spark: SparkSession, *filter_sets: FilterSet) -> "FilterSets":
        """Create an instance from the given filter sets, numbering `filter_id` from 1."""
        rows = [
            (i, *astuple(filter_set))
            for i, filter_set in enumerate(filter_sets, start=1)
        ]
        return cls(local_table(spark, rows, DASHBOARD_FILTERS.schema))

    def by_district(self, df: DataFrame) -> DataFrame:
        """Apply only the district filters."""
        return self._match(df, F.lit(DISTRICT), F.col(DISTRICT))

    def by_complaint_type(self, df: DataFrame) -> DataFrame:
        """Apply only the complaint type filters."""
        return self._match(df, F.lit(_TYPE), F.col(_TYPE))

    def by_day(self, df: DataFrame) -> DataFrame:
        """Apply only the date range filters. Each range is indexed by the years it spans."""
        return self._match(df, F.lit(DAY), F.year(DAY), _in_date_range())

    def by_own_column(self, df: DataFrame) -> DataFrame:
        """Filter each row only on the column named in its `filtered_by` value, if any."""
        value = F.coalesce(
            F.col(DISTRICT).cast("string"), _TYPE, F.year(DAY).cast("string")
        )
        column = F.coalesce("filtered_by", F.lit(_NO_COLUMN))
        return self._match(df, column, value, F.col(DAY).isNull() | _in_date_range())

    def by_all(self, df: DataFrame) -> DataFrame:
        """Apply the district, complaint type and date filters together.

        Dates outside the sets' overall range are dropped first to enable Silver partition pruning.
        """
        min_date, max_date = self._day_range
        if min_date:
            df = df.filter(F.col(DAY) >= date_literal(min_date))
        if max_date:
            df = df.filter(F.col(DAY) <= date_literal(max_date))
        type_matches = F.col("_types").isNull() | F.array_contains(
            "_types", F.col(_TYPE)
        )
        return self._match(
            df, F.lit(DISTRICT), F.col(DISTRICT), _in_date_range() & type_matches
        )

    @cached_property
    def _day_range(self) -> tuple[date | None, date | None]:
        min_date = F.when(F.every(F.col("_from").isNotNull()), F.min("_from"))
        max_date = F.when(F.every(F.col("_to").isNotNull()), F.max("_to"))
        return tuple(self._sets.agg(min_date, max_date).first())

    @cached_property
    def _index(self) -> Lookup:
        """Index each set by a `<column>=<value>` join key for every value in its three filters."""
        values_by_column = {
            DISTRICT: "_districts",
            _TYPE: "_types",
            DAY: "sequence(year(_from), year(_to))",
            _NO_COLUMN: "NULL",
        }
        join_keys = [
            F.expr(
                f"transform(coalesce(array_distinct(cast({values} AS array<string>)), "
                f"array('{_WILDCARD}')), value -> '{column}=' || value)"
            )
            for column, values in values_by_column.items()
        ]
        index = self._sets.withColumn("_key", F.explode(F.concat(*join_keys))).drop(
            "_districts"
        )
        return Lookup(index, ["_key"])

    def _match(
        self,
        df: DataFrame,
        column: Column,
        value: Column,
        condition: Column | None = None,
    ) -> DataFrame:
        row_value = F.col("_own")
        wildcard_key = F.concat(column, F.lit(f"={_WILDCARD}"))
        keys = F.array(wildcard_key, F.concat(column, F.lit("="), row_value))
        join_key = F.explode(
            F.when(row_value != _WILDCARD, keys).otherwise(F.array(wildcard_key))
        )
        keyed_df = df.withColumn("_own", value.cast("string")).withColumn(
            "_key", join_key
        )
        matched_df = self._index.join(keyed_df)
        if condition is not None:
            matched_df = matched_df.filter(condition)
        return matched_df.select(FILTER_ID, *df.columns)


def _in_date_range() -> Column:
    day = F.col(DAY)
    return day.between(F.coalesce("_from", day), F.coalesce("_to", day))


def _null_if_empty(entries: Column) -> Column:
    return F.when(F.array_size(entries) > 0, entries)
