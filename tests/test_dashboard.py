"""Test dashboard filter sets and panels against hand-computed results."""

from datetime import date

import pytest

from civiclake.dashboard import panels, queries
from civiclake.dashboard.filters import FilterSet, FilterSets
from civiclake.gold import tables
from civiclake.snapshot import AS_OF
from tests.support import assert_matches_sql, closed_record, record, silver, values

APRIL, MAY = date(2026, 4, 1), date(2026, 5, 1)


def test_filter_sets_select_matching_rows(spark, either_scale):
    records = [
        record("a", council_district="1"),
        record(
            "b", council_district="2", complaint_type="crater", created_date=str(MAY)
        ),
        record("c", complaint_type=" "),
    ]
    cases = [
        (FilterSet(), "abc"),
        (FilterSet([None], ["", "\xa0", None]), "abc"),
        (FilterSet([1, 1, 2, None]), "ab"),
        (FilterSet(complaint_types=["Crater", "Crater", " crater", ""]), "a"),
        (FilterSet([2], ["Crater"]), ""),
        (FilterSet(date_from=MAY, date_to=MAY), "b"),
        (FilterSet(date_to=APRIL), "ac"),
        (FilterSet(date_from=MAY, date_to=APRIL), ""),
    ]
    filters = FilterSets.of(spark, *[filter_set for filter_set, _ in cases])
    assert values(
        filters.by_all(silver(spark, records)), "filter_id", "unique_key"
    ) == [
        (filter_id, key)
        for filter_id, (_, keys) in enumerate(cases, start=1)
        for key in keys
    ]


def test_kpi_summary_uses_unweighted_mean_of_district_means(spark):
    records = [
        closed_record(1, 10, council_district="1"),
        record("waiting, no district"),
    ]
    silver_df = silver(
        spark, records + [closed_record(2, 20, council_district="2")] * 9
    )
    filters = FilterSets.of(spark, FilterSet(date_from=MAY), FilterSet([999]))
    aging_df = tables.open_backlog_aging(silver_df, AS_OF)
    kpi_df = panels.kpi_summary(
        tables.district_performance(silver_df), aging_df, filters
    )
    assert values(kpi_df) == [(1, 10, 100.0, 15.0, 1), (2, 0, 0.0, 0.0, 1)]


def test_top_districts_filters_before_limit_and_breaks_ties_by_key(spark):
    silver_df = silver(
        spark,
        [record(council_district=str(district_id)) for district_id in range(1, 22)],
    )
    filters = FilterSets.of(
        spark, FilterSet(complaint_types=["ignored"]), FilterSet([21])
    )
    top_districts_df = panels.top_districts(
        tables.district_performance(silver_df), filters
    )
    expected = [(1, district_id, district_id) for district_id in range(1, 21)] + [
        (2, 1, 21)
    ]
    assert (
        values(top_districts_df, "filter_id", "position", "council_district")
        == expected
    )


@pytest.mark.parametrize(
    "query", [queries.filtered_agency_efficiency, queries.request_drilldown]
)
def test_queries_match_sql_with_too_many_filter_sets_to_broadcast(
    spark, data_dirs, at_scale, query
):
    assert_matches_sql(
        query(spark, data_dirs["awkward"]), data_dirs["awkward"], query.__name__
    )
