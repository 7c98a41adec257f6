"""Test named queries on small edge-case inputs against hand-computed results."""

import json
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from civiclake.catalog import discover_queries
from civiclake.snapshot import AS_OF
from tests.awkward_data import write_tables
from tests.support import CREATED, closed_record, iso_timestamp, record, values, version

APRIL_1 = date(2026, 4, 1)
APRIL_2 = date(2026, 4, 2)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a named-query runner that returns sorted rows, optionally for selected columns."""

    def run_query(name, requests=(), columns=(), **tables):
        data_dir = write_tables(tmp_path, {"service_requests": requests, **tables})
        return values(discover_queries()[name](spark, data_dir), *columns)

    return run_query


def district_record(district, **fields):
    return record(council_district=district and str(district), **fields)


def later(hours):
    return AS_OF + timedelta(hours=hours)


def page(file_id, run_id, page_number, records):
    body = records if isinstance(records, str) else json.dumps(records)
    return file_id, run_id, f"bronze_page_{page_number}.json", body


def test_unreadable_values_include_blanks_and_rejected_records_but_not_nulls(answer):
    requests = [
        record(None, council_district="7.5", latitude=" "),
        record(council_district="7.5", due_date="2026-02-30"),
        record(council_district="7.0", longitude="NaN", closed_date=" 2026-04-02 "),
    ]
    assert answer("unreadable_values", requests) == [
        ("council_district", "7.5", 2),
        ("due_date", "2026-02-30", 1),
        ("latitude", " ", 1),
        ("longitude", "NaN", 1),
    ]


def test_cross_field_checks_use_strict_comparisons_and_include_zero_counts(answer):
    requests = [
        closed_record(
            hours=0,
            due_date=iso_timestamp(),
            resolution_action_updated_date=iso_timestamp(),
        ),
        record(
            closed_date=iso_timestamp(seconds=-1),
            due_date=iso_timestamp(seconds=-1),
            latitude="1",
        ),
        record(
            status="Closed",
            created_date=iso_timestamp(AS_OF),
            latitude="x",
            longitude="2",
        ),
        record(created_date=iso_timestamp(AS_OF, seconds=1)),
    ]
    assert answer("cross_field_checks", requests) == [
        ("ROAD", "closed_before_created", 1, 4),
        ("ROAD", "closed_without_date", 1, 4),
        ("ROAD", "created_in_future", 1, 4),
        ("ROAD", "due_before_created", 1, 4),
        ("ROAD", "half_coordinates", 2, 4),
        ("ROAD", "open_with_closed_date", 1, 4),
        ("ROAD", "updated_before_created", 0, 4),
    ]


def test_location_audit_classifies_coordinate_consistency(answer):
    def location_record(point, latitude="2"):
        return record(latitude=latitude, longitude="1", location={"coordinates": point})

    points = [[1.000009, 2.0], [2.0, 1.0], [1.00002, 2.0], [1.0, 2.0, 3.0], [1.0, None]]
    requests = [
        *map(location_record, points),
        location_record([1.0, 2.0], "x"),
        record(None, borough=" north"),
    ]
    assert answer("location_point_audit", requests) == [
        ("NORTH", "neither", 1),
        ("UNSPECIFIED", "agree", 1),
        ("UNSPECIFIED", "differ", 1),
        ("UNSPECIFIED", "point_only", 1),
        ("UNSPECIFIED", "swapped", 1),
        ("UNSPECIFIED", "text_only", 2),
    ]


def test_category_counts_preserve_raw_values_and_use_dense_rank(answer):
    requests = [
        record(None, status=status) for status in ("Open", "Open", None, None, "open ")
    ]
    assert [
        row[1:]
        for row in answer("category_value_counts", requests)
        if row[0] == "status"
    ] == [
        ("Open", 2, 0.4, 1),
        ("open ", 1, 0.2, 2),
        (None, 2, 0.4, 1),
    ]


def test_label_variants_normalise_case_and_whitespace_but_not_accents(answer):
    labels = ["a b", " a b", "A\t B", "A\t B", "A b", "cafe", "café"]
    assert answer("label_variants", [record(descriptor=label) for label in labels]) == [
        ("descriptor", "A\t B", "A B", 2, "A\t B"),
        ("descriptor", "A b", "A B", 1, "A\t B"),
        ("descriptor", "a b", "A B", 2, "A\t B"),
    ]


def test_dictionary_violations_use_exact_match_on_cleaned_labels(answer):
    entries = [
        ("agency", "ROAD"),
        ("status", "Open "),
        ("status", "Open "),
        ("status", None),
    ]
    entries += [
        ("borough", "UNSPECIFIED"),
        ("complaint_type", "Crater"),
        ("descriptor", "Unused"),
    ]
    requests = [record(agency=" ROAD"), record(agency="road")]
    assert answer("dictionary_violations", requests, data_dictionary=entries) == [
        ("agency", "road", "unlisted", 1),
        ("open_data_channel_type", "UNKNOWN", "unlisted", 2),
        ("status", "Open", "unlisted", 2),
        ("status", "Open ", "unused", 0),
    ]


def test_column_profile(answer):
    requests = [
        district_record(7, community_board=""),
        district_record("07", created_date=iso_timestamp(days=1)),
        district_record(-2),
    ]
    profile = {
        name: tuple(stats) for name, *stats in answer("silver_column_profile", requests)
    }
    assert len(profile) == 26
    assert profile["council_district"] == (3, 0, 2, -2, 7, None, None)
    assert profile["community_board"] == (3, 2, 1, None, None, None, None)
    assert profile["closed_date"] == (3, 3, 0, None, None, None, None)
    assert profile["created_date_partition"][-2:] == (
        datetime(2026, 4, 1),
        datetime(2026, 4, 2),
    )


def test_partition_balance(answer):
    requests = [record(created_date=iso_timestamp(days=1), complaint_type="")] + [
        record()
    ] * 3
    assert answer("partition_balance", [*requests, record(complaint_type="Lamp")]) == [
        ("borough", 1, 5, 5.0, 5, 1.0),
        ("complaint_type", 3, 1, 1.0, 3, 0.6),
        ("created_date_partition", 2, 1, 2.5, 4, 0.8),
    ]


def test_weeks_start_on_monday_and_missing_weeks_count_as_zero(answer):
    requests = [
        closed_record(hours=3, created_date="2026-04-05T23:59"),
        record(),
        record(),
    ]
    requests += [record(created_date=day) for day in ("2026-04-06", "2026-04-20")]
    assert answer("weekly_trends", requests) == [
        (date(2026, 3, 30), 3, 1, 3.0, 0.3333, 0, None),
        (date(2026, 4, 6), 1, 0, None, 0.0, 3, approx(-2 / 3)),
        (date(2026, 4, 20), 1, 0, None, 0.0, 0, None),
    ]


def test_peaks_require_28_days_of_history_five_requests_and_twice_the_baseline(answer):
    volumes = {
        ("A", 0): 70,
        ("A", 28): 5,
        ("A", 57): 5,
        ("B", 27): 71,
        ("B", 28): 5,
        ("B", 60): 4,
    }
    requests = [
        record(agency=agency, created_date=iso_timestamp(days=day))
        for (agency, day), volume in volumes.items()
        for _ in range(volume)
    ]
    assert answer("peak_demand_days", requests) == [
        ("A", date(2026, 4, 29), 5, 2.5, 2.0),
        ("A", date(2026, 5, 28), 5, 0.0, None),
    ]


def test_lift_excludes_null_districts(answer):
    requests = [
        district_record(1),
        district_record(1, complaint_type="Lamp"),
        district_record(2),
        district_record(2),
        district_record(None),
    ]
    assert answer("district_complaint_lift", requests) == [
        (1, "Crater", 1, 0.5, 0.75, approx(2 / 3), 1),
        (1, "Lamp", 1, 0.5, 0.25, 2.0, 1),
        (2, "Crater", 2, 1.0, 0.75, approx(4 / 3), 1),
    ]


def test_adoption_gaps_include_channels_unused_by_a_district(answer):
    district_channels = [(1, "web"), (1, " "), (2, " WEB"), (2, "Web"), (None, "phone")]
    requests = [
        district_record(district, open_data_channel_type=channel)
        for district, channel in district_channels
    ]
    assert answer("channel_adoption_gaps", requests) == [
        (1, "", 1, 0.5, 0.25, 2.0),
        (1, "WEB", 1, 0.5, 0.75, approx(2 / 3)),
        (2, "", 0, 0.0, 0.25, 0.0),
        (2, "WEB", 2, 1.0, 0.75, approx(4 / 3)),
    ]


def test_request_is_stale_after_30_full_days_of_inactivity(answer):
    requests = [
        record("just", resolution_action_updated_date=iso_timestamp(AS_OF, days=-30)),
        record(
            "not yet",
            resolution_action_updated_date=iso_timestamp(AS_OF, days=-30, seconds=1),
        ),
        record("early update", resolution_action_updated_date=iso_timestamp(days=-9)),
        record("twice"),
        closed_record("twice"),
    ]
    columns = ("unique_key", "last_activity", "idle_days", "never_updated")
    assert answer("stale_open_requests", requests, columns) == [
        ("early update", CREATED, 103, False),
        ("just", datetime(2026, 6, 13, 8), 30, False),
        ("twice", CREATED, 103, True),
    ]


def test_oldest_open_requests_sort_keys_as_strings_and_exclude_future_dates(answer):
    requests = [record(9), record(10), record(10), closed_record(1)]
    requests += [
        record(key, created_date=iso_timestamp(AS_OF, seconds=key)) for key in (0, 1)
    ]
    assert answer(
        "oldest_open_requests", requests, ("position", "unique_key", "age_days")
    ) == [
        (1, "10", 103),
        (2, "10", 103),
        (3, "9", 103),
        (4, "0", 0),
    ]


def test_request_due_exactly_at_as_of_time_is_not_overdue(answer):
    requests = [
        record(due_date=iso_timestamp(AS_OF, hours=hours)) for hours in (0, -0.5, -2.5)
    ]
    requests += [
        record(),
        record(agency="road"),
        closed_record(agency="BINS", due_date=iso_timestamp()),
    ]
    assert answer("overdue_by_agency", requests) == [
        ("ROAD", "Unknown", 4, 3, 2, 1.5, 2.5),
        ("road", "Unknown", 1, 0, 0, None, None),
    ]


def test_backlog_carries_over_earlier_requests_and_ignores_invalid_closures(answer):
    requests = [
        district_record(
            1, created_date="2026-03-31", status="Closed", closed_date="2026-04-02"
        ),
        district_record(1, status="Closed", closed_date="2026-03-01"),
        district_record(1, closed_date="2026-04-02"),
    ]
    backlog = answer("daily_backlog", requests)
    assert backlog[:2] == [(1, APRIL_1, 2, 1, 2), (1, APRIL_2, 0, 1, 1)]
    assert (len(backlog), backlog[-1]) == (103, (1, date(2026, 7, 12), 0, 0, 1))


def test_survival_rounds_durations_up_and_right_censors_open_requests(answer):
    requests = [closed_record(hours=hours) for hours in (1, 1.01, 100, -1)]
    requests += [
        record(created_date=iso_timestamp(AS_OF, hours=hours))
        for hours in (-1.5, -200, 1)
    ]
    assert answer("resolution_survival", requests) == [
        ("ROAD", 1, approx(4 / 5), 1, 4),
        ("ROAD", 24, approx(4 / 5 * 3 / 4), 2, 2),
        ("ROAD", 168, approx(4 / 5 * 3 / 4 * 1 / 2), 3, 1),
        ("ROAD", 720, approx(0.3), 3, 0),
    ]


def test_bucket_mix_has_inclusive_bounds_and_empty_buckets(answer):
    requests = [closed_record(hours=hours, status="Open") for hours in (1, 168, -1)]
    assert answer("resolution_bucket_mix", [*requests, record(status="Closed")]) == [
        ("Crater", "1-24h", 0, 0.0),
        ("Crater", "1-7d", 1, 0.25),
        ("Crater", "<1h", 1, 0.25),
        ("Crater", ">7d", 0, 0.0),
        ("Crater", "unresolved", 2, 0.5),
    ]


def test_district_speed_adjusts_for_complaint_type_mix(answer):
    resolution_times = [
        ("1", "Tree", 90),
        ("1", "Tree", 90),
        ("2", "Tree", 120),
        ("2", "Noise", 4),
    ]
    requests = [
        closed_record(
            hours=hours, council_district=district, complaint_type=complaint_type
        )
        for district, complaint_type, hours in resolution_times
    ]
    assert answer(
        "district_adjusted_speed", [*requests, district_record(3), closed_record()]
    ) == [
        (1, 2, 90.0, 100.0, 0.9),
        (2, 2, 62.0, 52.0, approx(62 / 52)),
    ]


def test_repeat_complaint_must_be_strictly_after_closure_and_within_a_week(answer):
    requests = [
        closed_record(incident_address=address) for address in ("a", "b", "c", "d", " ")
    ]
    for address, hours in [
        (" A", 169),
        ("a", 2),
        ("b", 1),
        ("c", 169.001),
        (" ", 2),
        ("d", 2),
    ]:
        requests.append(
            record(incident_address=address, created_date=iso_timestamp(hours=hours))
        )
    requests[-1]["complaint_type"] = "crater"
    assert answer("repeat_after_closure", requests) == [("Crater", 4, 1, 0.25)]


def test_bronze_runs_are_validated_against_manifests(answer):
    # The truncated page is synthetic test data.
    pages = [
        page(1, 1, 1, [{}, {}]),
        page(2, 1, 9, []),
        page(3, 2, 1, "[{"),
        page(4, 3, 1, [{}]),
    ]
    file_names = [
        "bronze_page_1.json",
        "bronze_page_2.json",
        "bronze_page_2.json",
        None,
    ]
    manifests = [
        {"run_id": 1, "total_records": 2, "total_pages": 2, "page_files": file_names},
        {
            "run_id": 2,
            "total_records": 0,
            "total_pages": 1,
            "page_files": file_names[:1],
        },
        {"run_id": 4, "total_records": 0, "total_pages": 0, "page_files": []},
    ]
    non_page_file = (5, 4, "notes.json", "[{}]")
    assert answer(
        "bronze_validate",
        bronze_files=[*pages, non_page_file],
        bronze_manifests=manifests,
    ) == [
        (1, 2, 2, 2, 2, 0, 1, 1, True),
        (2, 0, 0, 1, 1, 1, 0, 0, False),
        (3, None, 1, None, 1, 0, 0, 1, False),
        (4, 0, 0, 0, 0, 0, 0, 0, True),
    ]


def test_field_drift_counts_null_fields_and_skips_empty_pages(answer):
    records = [
        {"status": None, "agency": "A"},
        {"status": "x", "Status": {"borough": 1}},
    ]
    pages = [
        page(1, 1, 1, records),
        page(2, 1, 2, [{"status": "x"}, {}]),
        page(3, 1, 3, []),
    ]
    drift = answer("bronze_field_drift", bronze_files=[*pages, page(4, 2, 1, [])])
    assert len(drift) == 18 and (1, "borough", 2, 0, 0, "missing") in drift
    assert [row[1:] for row in drift if row[-1] != "missing"] == [
        ("Status", 2, 1, 1, "extra"),
        ("agency", 2, 1, 1, "partial"),
        ("status", 2, 2, 3, "complete"),
    ]


def test_field_changes_order_by_fetch_time_then_id_and_compare_raw_text(answer):
    versions = [version(9, 1, record()), version(2, 6, record(status="Open "))] * 2
    versions += [
        version(3, 6, record(status="Open ", borough="")),
        version(4, 7, record(None)),
    ]
    assert answer("refetch_field_changes", request_refetches=versions) == [
        (2, "status", "1", later(6), "Open", "Open "),
        (3, "borough", "1", later(6), None, ""),
    ]


def test_reverting_to_an_earlier_status_starts_a_new_period(answer):
    states = [
        (1, 0, "Open"),
        (2, 1, " Open"),
        (2, 1, " Open"),
        (3, 6, "Closed"),
        (4, 6, "Open"),
    ]
    versions = [
        version(refetch_id, hours, record(status=status))
        for refetch_id, hours, status in states
    ]
    assert answer("request_status_history", request_refetches=versions) == [
        ("1", 1, "Open", "ROAD", later(0), later(6), False, 2),
        ("1", 2, "Closed", "ROAD", later(6), later(6), False, 1),
        ("1", 3, "Open", "ROAD", later(6), None, True, 1),
    ]


def test_handoffs_ignore_case_and_null_agencies(answer):
    agencies = ["ROAD", "road", None, "BINS", "ROAD", "BINS"]
    versions = [
        version(hour, hour, record(agency=agency, created_date=iso_timestamp(AS_OF)))
        for hour, agency in enumerate(agencies)
    ]
    assert answer("agency_handoffs", request_refetches=versions * 2) == [
        ("BINS", "ROAD", 1, 1, 4.0),
        ("ROAD", "BINS", 2, 1, 4.0),
    ]


def test_top_district_per_type_ignores_nulls_and_breaks_ties_by_lowest_id(answer):
    requests = [
        district_record(10),
        district_record(9),
        record(),
        record(),
        record(complaint_type=None),
    ]
    assert answer("g2_complaint_distribution", requests) == [
        ("Crater", 4, 9, 1),
        ("Unknown", 1, None, None),
    ]


CHANNEL_RECORDS = [
    district_record(1, open_data_channel_type=" web", community_board="B"),
    district_record(1, open_data_channel_type="WEB", community_board="A"),
    district_record(1, community_board="B"),
    district_record(2, open_data_channel_type=" "),
    district_record(None, open_data_channel_type="phone"),
]


def test_channel_mix_uses_district_level_community_board(answer):
    assert answer("g8_channel_mix_by_district", CHANNEL_RECORDS) == [
        (1, "UNKNOWN", 1, "B"),
        (1, "WEB", 2, "B"),
        (2, "", 1, None),
    ]


def test_channel_matrix_includes_only_districts_and_channels_matching_filter_set(
    answer,
):
    filter_sets = [(1, [None], ["none"]), (2, [2, 2], None), (3, [9], [])]
    assert answer("channel_matrix", CHANNEL_RECORDS, dashboard_filters=filter_sets) == [
        (1, 1, "", "B", 0),
        (1, 1, "UNKNOWN", "B", 1),
        (1, 1, "WEB", "B", 2),
        (1, 2, "", "", 1),
        (1, 2, "UNKNOWN", "", 0),
        (1, 2, "WEB", "", 0),
        (2, 2, "", "", 1),
    ]


def test_cube_distinguishes_subtotals_from_null_districts(answer):
    requests = [
        closed_record(hours=2, council_district="1"),
        record(due_date=iso_timestamp()),
    ]
    cube = answer("filter_cube", [*requests, closed_record(hours=5, status="Open")])
    assert len(cube) == 12
    assert [row for row in cube if row[1] and not row[2]] == [
        (False, True, False, 1, None, APRIL_1, 1, 1, 0, 1, 2.0),
        (False, True, False, None, None, APRIL_1, 2, 0, 1, 1, 5.0),
        (True, True, False, None, None, APRIL_1, 3, 1, 1, 2, 3.5),
    ]


def test_heatmap_matrix_starts_on_monday_and_is_zero_filled(answer):
    timestamps = ["2026-04-05T23:59:59.999", "2026-04-06", "2026-04-13T00:59"]
    matrix = answer(
        "heatmap_matrix", [record(created_date=timestamp) for timestamp in timestamps]
    )
    assert matrix[0] == (1, "Monday", 2, *[0] * 23)
    assert matrix[6] == (7, "Sunday", *[0] * 23, 1)
    assert [sum(row[2:]) for row in matrix] == [2, 0, 0, 0, 0, 0, 1]


def test_drilldown_returns_latest_100_matching_requests_with_total_count(answer):
    requests = [
        district_record(1, unique_key=f"{n:03}", created_date=iso_timestamp(days=n % 3))
        for n in range(180)
    ]
    requests += [district_record(2), district_record(1, complaint_type="crater")]
    filter_sets = [
        (1, [1, 1], ["Crater", " "], APRIL_1, APRIL_2),
        (2, None, None, APRIL_2, APRIL_1),
    ]
    columns = ("filter_id", "position", "unique_key", "slice_volume")
    expected_keys = [*range(1, 180, 3), *range(0, 120, 3)]
    assert answer(
        "request_drilldown", requests, columns, dashboard_filters=filter_sets
    ) == [
        (1, position, f"{key:03}", 120)
        for position, key in enumerate(expected_keys, start=1)
    ]
