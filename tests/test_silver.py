"""Test cleaning rules and silver table builds, merges, backfills and validation."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from civiclake.schemas import DAY, SILVER_SCHEMA
from civiclake.silver import build, versions
from civiclake.silver.cleaning import clean_requests
from civiclake.silver.merge import merge_refetches
from civiclake.silver.queries import silver_deduplicate
from civiclake.silver.table import REPLACED_DIR, SilverTable
from civiclake.silver.validation import validate_silver
from civiclake.snapshot import AS_OF
from civiclake.sources import files
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import REQUEST_REFETCHES, SERVICE_REQUESTS
from tests import support
from tests.support import (
    closed_record,
    data_files,
    iso_timestamp,
    executed_plan,
    raw,
    record,
    refetches,
    values,
    version,
)

FIRST, SECOND, THIRD, FOURTH = (date(2026, 4, day) for day in (1, 2, 3, 4))

STORED_RECORDS = [
    record("moves", created_date=str(FIRST)),
    record("twice", created_date=str(SECOND), descriptor="old"),
    record("twice", created_date=str(SECOND), descriptor="old"),
    record("neighbour", created_date=str(SECOND)),
    record("bystander", created_date=str(THIRD)),
]
REFETCH_BATCH = [
    version(1, 6, record("moves", created_date=str(FOURTH))),
    version(9, 6, record("twice", created_date=str(SECOND), status="Pending")),
    version(2, 12, record("twice", created_date=str(SECOND), status="Assigned")),
    version(3, 12, record("twice", created_date=str(SECOND), status="Closed")),
    version(4, 18, record("twice", created_date="tbc")),
    version(5, 6, record("new", created_date=str(FOURTH))),
]
EXPECTED_MERGED_ROWS = [
    ("bystander", THIRD, "Open"),
    ("moves", FOURTH, "Open"),
    ("neighbour", SECOND, "Open"),
    ("new", FOURTH, "Open"),
    ("twice", SECOND, "Closed"),
]


@pytest.fixture
def table(spark, tmp_path):
    build.build_silver(raw(spark, STORED_RECORDS), str(tmp_path / "silver"), AS_OF)
    return SilverTable(spark, str(tmp_path / "silver"))


def content(table):
    return values(table.read(), "unique_key", DAY, "status")


def failed_checks(table):
    checks = validate_silver(table.spark, table.folder)
    return {check.name: check.actual for check in checks if not check.passed}


def test_cleaning_output_matches_silver_schema(spark):
    assert (
        support.silver(spark, [record()]).schema.simpleString()
        == SILVER_SCHEMA.simpleString()
    )


def test_rejects_only_rows_with_null_key_or_invalid_created_date(spark, tmp_path):
    valid = [record(""), record(" 1"), record(2), record(2)]
    invalid = [record(None, created_date=None), record(3, created_date=None)]
    raw_df = raw(spark, [*valid, *invalid, record(4, created_date=" ")])
    assert values(clean_requests(raw_df, AS_OF), "unique_key") == ["", " 1", "2", "2"]
    for _ in range(2):
        quarantined_df = build.quarantine_rejected(raw_df, str(tmp_path))
    assert quarantined_df.columns == [*raw_df.columns, "reason"]
    assert values(quarantined_df, "unique_key", "reason") == [
        ("3", "missing_created_date"),
        ("4", "unreadable_created_date"),
        (None, "missing_key"),
    ]


def test_is_closed_and_resolution_time_are_independent(spark):
    records = [
        closed_record("backwards", hours=-1),
        closed_record("instant", hours=0, status="Closed\t"),
        closed_record("lower case", hours=2, status="closed"),
        record("undated", status="Closed"),
    ]
    columns = (
        "unique_key",
        "is_closed",
        "resolution_time_hours",
        "is_data_quality_issue",
    )
    assert values(support.silver(spark, records), *columns) == [
        ("backwards", True, None, True),
        ("instant", True, 0.0, False),
        ("lower case", False, 2.0, False),
        ("undated", True, None, False),
    ]


def test_is_overdue_requires_open_request_due_strictly_before_as_of(spark):
    past_due = iso_timestamp(AS_OF, seconds=-1)
    records = [
        record(1),
        record(2, due_date=iso_timestamp(AS_OF)),
        closed_record(3, due_date=past_due),
    ]
    df = support.silver(spark, [*records, record(4, due_date=past_due)])
    assert [flag for _, flag in values(df, "unique_key", "is_overdue")] == [
        False
    ] * 3 + [True]


def test_missing_optional_field_is_reported_and_treated_as_null(spark, tmp_path):
    manifest = build.build_silver(
        raw(spark, [record()]).drop("agency"), str(tmp_path), AS_OF
    )
    assert "agency" in manifest["fields_without_values"]
    assert "status" not in manifest["fields_without_values"]
    assert values(SilverTable(spark, str(tmp_path)).read(), "agency") == ["Unknown"]


def test_invalid_input_raises_and_preserves_existing_table(spark, table):
    files_before = data_files(table.folder)
    missing_key_df = raw(spark, STORED_RECORDS).drop("unique_key")
    for invalid_df in (missing_key_df, raw(spark, [record(None)]), raw(spark, [])):
        with pytest.raises(ValueError):
            build.build_silver(invalid_df, table.folder, AS_OF)
    assert data_files(table.folder) == files_before


def test_build_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        build.build_silver(raw(spark, STORED_RECORDS), str(tmp_path), AS_OF)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_rebuild_removes_stale_partitions(spark, table):
    records = [
        closed_record(1, hours=-1),
        record(2, due_date=iso_timestamp()),
        record(None),
    ]
    manifest = build.build_silver(raw(spark, records), table.folder, AS_OF)
    assert table.days() == [FIRST]
    assert table.manifest() == manifest
    expected = build.audit_counts(raw(spark, records), AS_OF).first().asDict()
    assert list(expected.values()) == [3, 2, 26, DAY, 1, 1, 1, 1, 1]
    assert {name: manifest[name] for name in expected} == expected


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, table, either_scale
):
    unaffected_files = data_files(f"{table.folder}/{DAY}={THIRD}")
    result = merge_refetches(refetches(spark, REFETCH_BATCH * 2), table.folder, AS_OF)
    assert result.days == [FIRST, SECOND, FOURTH]
    assert content(table) == EXPECTED_MERGED_ROWS
    labelled = values(
        result.label(table.read()), "unique_key", "merge_action", "descriptor"
    )
    assert [row[1] for row in labelled] == [
        "kept",
        "updated",
        "kept",
        "inserted",
        "updated",
    ]
    assert labelled[-1][2] == "Unknown"

    merge_refetches(refetches(spark, REFETCH_BATCH), table.folder, AS_OF)
    assert content(table) == EXPECTED_MERGED_ROWS
    assert data_files(f"{table.folder}/{DAY}={THIRD}") == unaffected_files
    assert all(
        file.startswith((DAY, REPLACED_DIR)) for file in data_files(table.folder)
    )
    assert spark.read.parquet(table.folder).count() == len(EXPECTED_MERGED_ROWS)
    assert (table.manifest()["partition_count"], table.manifest()["rows_closed"]) == (
        3,
        1,
    )
    assert failed_checks(table) == {}


@pytest.mark.parametrize("moves_done", [0, 1, 2, 3])
def test_merge_recovers_from_interrupted_partition_swap(
    spark, table, monkeypatch, moves_done
):
    allowed_moves = [files.move] * moves_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *args: allowed_moves.pop()(*args))
        merge_refetches(refetches(spark, REFETCH_BATCH), table.folder, AS_OF)
    with pytest.raises(RuntimeError, match="interrupted"):
        table.read()

    merge_refetches(refetches(spark, REFETCH_BATCH), table.folder, AS_OF)
    assert content(table) == EXPECTED_MERGED_ROWS
    assert failed_checks(table) == {}


def test_late_arriving_batch_does_not_overwrite_newer_version(spark, table):
    merge_refetches(refetches(spark, REFETCH_BATCH), table.folder, AS_OF)
    late_batch = [
        version(8, 11, record("twice", created_date=str(FIRST))),
        version(0, 6, record("moves", created_date=str(THIRD))),
        version(7, 1, record("neighbour", created_date=str(SECOND))),
    ]
    for _ in range(2):
        result = merge_refetches(refetches(spark, late_batch), table.folder, AS_OF)
        assert (result.days, values(result.actions)) == (
            [SECOND],
            [("neighbour", "updated")],
        )
        assert content(table) == EXPECTED_MERGED_ROWS
    assert (
        merge_refetches(refetches(spark, late_batch[:2]), table.folder, AS_OF).days
        == []
    )
    assert failed_checks(table) == {}


def test_backfill_filters_by_date_before_parsing_other_fields(
    spark, table, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        SilverTable, "replace_days", lambda *args: plans.append(executed_plan(args[-1]))
    )
    build.backfill_days(
        materialize(raw(spark, STORED_RECORDS)), table.folder, SECOND, THIRD, AS_OF
    )
    # Spark prints plan operators in reverse execution order.
    assert plans[0].index(f">= {SECOND}") > plans[0].rindex("AS closed_date")


def test_backfill_overwrites_only_partitions_in_range(spark, table):
    unaffected_files = data_files(f"{table.folder}/{DAY}={FIRST}")
    due = iso_timestamp(AS_OF, days=1)
    records = [
        record(day, created_date=str(day), due_date=due)
        for day in (FIRST, SECOND, FOURTH)
    ]
    later_as_of = AS_OF + timedelta(days=2)
    manifest = build.backfill_days(
        raw(spark, records), table.folder, SECOND, FOURTH, later_as_of
    )
    assert values(table.read(), "unique_key") == [str(SECOND), str(FOURTH), "moves"]
    assert data_files(f"{table.folder}/{DAY}={FIRST}") == unaffected_files
    assert (manifest["output_record_count"], manifest["rows_overdue_open"]) == (3, 2)


def test_validation_runs_all_checks_on_corrupt_table(spark, table):
    manifest = table.manifest()
    df = support.silver(spark, [closed_record(1, hours=-1), record(2)])
    corrupt_cols = {
        "unique_key": F.lit(None).cast("string"),
        "resolution_time_hours": F.lit(0.0),
    }
    table.replace_all(df.withColumns(corrupt_cols).withColumnRenamed("borough", "area"))
    table.write_manifest(manifest)
    assert failed_checks(table) == {
        "row_count": 2,
        "columns": 2,
        "critical_nulls": 2,
        "quality_count": 1,
        "flagged_nulled": 1,
    }
    assert (
        validate_silver(spark, table.folder)[1].detail
        == "missing ['borough'], extra ['area']"
    )


def test_build_from_page_files_reports_malformed_pages_and_tracks_lineage(
    spark, tmp_path
):
    pages_dir = tmp_path / "pages"
    silver = SilverTable(spark, str(tmp_path / "silver"))
    pages_dir.mkdir()
    (pages_dir / "manifest.json").write_text(json.dumps([record("stray")]))
    with pytest.raises(FileNotFoundError):
        build.build_silver_from_page_files(spark, str(pages_dir), silver.folder, AS_OF)

    body = json.dumps([record(1), record(2, borough="North")], indent=2)
    (pages_dir / "bronze_page_001.json").write_text(body)
    # Simulate truncated page files.
    (pages_dir / "bronze_page_002.json").write_text(body[:-9])
    (pages_dir / "bronze_page_003.json").write_text("")
    manifest = build.build_silver_from_page_files(
        spark, str(pages_dir), silver.folder, AS_OF
    )
    report_df = spark.read.json(f"{silver.folder}/{build.UNREADABLE_PAGES_PATH}")
    assert values(report_df, "file_name") == [
        "bronze_page_002.json",
        "bronze_page_003.json",
    ]
    assert manifest["unreadable_pages"] == 2

    merge_refetches(refetches(spark, [version(1, 6, record(1))]), silver.folder, AS_OF)
    assert values(silver.read(), "unique_key", "borough", "file_name") == [
        ("1", "UNSPECIFIED", None),
        ("2", "NORTH", "bronze_page_001.json"),
    ]
    assert failed_checks(silver) == {}


def test_history_queries_match_sql_with_hot_keys(spark, data_dirs, at_scale):
    refetches_df = REQUEST_REFETCHES.read(spark, data_dirs["awkward"])
    results = {
        "refetch_field_changes": versions.field_changes(refetches_df),
        "request_status_history": versions.status_history(
            versions.clean_versions(refetches_df, AS_OF)
        ),
    }
    for name, df in results.items():
        support.assert_matches_sql(df, data_dirs["awkward"], name)


def test_field_changes_ignores_redeliveries_and_handles_edge_cases(spark, either_scale):
    # Synthetic versions with null or empty keys and statuses, plus two that share a refetch ID.
    states = [(1, None, "Open"), (2, None, "Closed"), (3, " 1", "Open")]
    states += [(4, "", None), (5, "", ""), (6, "", ""), (7, "", None)]
    states += [
        (8, "1", "Open"),
        (9, "1", "Assigned"),
        (9, "1", "Closed"),
        (10, "1", "Open"),
    ]
    batch = [
        version(n, 6, {"unique_key": key, "status": status})
        for n, key, status in states
    ]
    changes_df = versions.field_changes(refetches(spark, batch * 3))
    assert values(
        changes_df, "refetch_id", "unique_key", "field_name", "old_value", "new_value"
    ) == [
        (5, "", "status", None, ""),
        (7, "", "status", "", None),
        (9, "1", "status", "Assigned", "Closed"),
        (9, "1", "status", "Open", "Assigned"),
        (10, "1", "status", "Closed", "Open"),
    ]
    assert values(versions.field_changes(refetches(spark, []))) == []


def test_deduplication_breaks_ties_by_raw_labels_and_handles_edge_cases(
    spark, tmp_path
):
    # Synthetic records with missing keys, timestamps and labels.
    records = [
        record(1, agency=agency) for agency in (None, " ZOO", "ROAD", "BINS", "ROAD")
    ]
    records += [
        record(2),
        record(2, agency=None, resolution_action_updated_date=iso_timestamp()),
    ]
    records += [record("", community_board=board) for board in ("", None)]
    records += [
        record(" 1"),
        record(None),
        record(1, agency="ZOO", created_date="soon"),
    ]
    raw(spark, records).write.parquet(SERVICE_REQUESTS.path(tmp_path))
    deduplicated_df = silver_deduplicate(spark, str(tmp_path))
    assert values(
        deduplicated_df,
        "unique_key",
        "agency",
        "descriptor",
        "community_board",
        "copies",
    ) == [
        ("", "ROAD", "Unknown", "", 2),
        (" 1", "ROAD", "Unknown", None, 1),
        ("1", "ROAD", "Unknown", None, 5),
        ("2", "Unknown", "Unknown", None, 2),
    ]
