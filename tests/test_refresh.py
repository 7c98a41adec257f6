"""Test full refresh restarts, reruns and validation failures, directly and through the CLI."""

import json
import re
from dataclasses import replace

import pytest

from civiclake import cli
from civiclake.bronze.table import BronzeTable
from civiclake.checks import Check, ValidationError
from civiclake.plans.refresh import LAYERS, FullRefresh
from civiclake.snapshot import AS_OF, INGEST_CUTOFF
from civiclake.sources.feeds import TableFeed
from civiclake.sources.manifests import read_manifest
from tests.support import data_files, iso_timestamp, raw, record, values


def make_feed(spark, *districts):
    records = [
        record(n, council_district=str(n), created_date=iso_timestamp(days=n))
        for n in districts
    ]
    return TableFeed(raw(spark, [*records, record(None)]), "export")


@pytest.fixture
def refresh(spark, tmp_path):
    return FullRefresh(
        spark, make_feed(spark, 1, 2, 3), str(tmp_path), INGEST_CUTOFF, AS_OF, 2
    )


def test_restart_skips_completed_layers_and_rerun_rebuilds_all(spark, refresh):
    def list_layer_files():
        return [data_files(refresh.folder(layer)) for layer in ("bronze", "silver")]

    assert refresh.run(through="silver") == ["bronze", "silver"]
    files_before = list_layer_files()
    assert refresh.run() == ["gold", "serving"]
    assert list_layer_files() == files_before
    assert values(spark.table("g1_district_performance"), "council_district") == [
        1,
        2,
        3,
    ]
    bronze, silver, gold, serving = (
        read_manifest(spark, refresh.folder(name)) for name in LAYERS
    )
    assert bronze["total_records"] == silver["source_bronze_record_count"] == 4
    assert silver["output_record_count"] == gold["source_silver_record_count"] == 3
    assert serving["table_count"] == 11

    assert replace(refresh, feed=make_feed(spark, 9)).run() == list(LAYERS)
    assert values(spark.table("g1_district_performance"), "council_district") == [9]
    assert [len(files) for files in list_layer_files()] == [1, 1]


def test_total_layer_size_is_smaller_than_raw_json(spark, tmp_path):
    raw_df = raw(
        spark, [record(key, council_district=str(key % 2)) for key in range(5_000)]
    )
    FullRefresh(
        spark, TableFeed(raw_df, "export"), str(tmp_path), INGEST_CUTOFF, AS_OF
    ).run()
    assert values(spark.table("g1_district_performance"), "total_volume") == [
        2_500,
        2_500,
    ]
    stored_bytes = sum(
        (tmp_path / file).stat().st_size for file in data_files(tmp_path)
    )
    assert stored_bytes < len(json.dumps(raw_df.toArrow().to_pylist())) / 5


def test_layer_failing_validation_is_not_marked_complete(refresh, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        ValidationError, match="record_count"
    ):
        patch.setattr(BronzeTable, "validate", lambda _: [Check("record_count", 4, 3)])
        refresh.run()
    assert refresh.run(through="bronze") == ["bronze"]
    assert refresh.run(through="bronze") == []
    assert replace(refresh, page_size=3).run(through="bronze") == ["bronze"]


def test_cli_resumes_partial_refresh_without_as_of(spark, tmp_path, capsys):
    raw(spark, [record()]).write.parquet(f"{tmp_path}/feed")

    def run_refresh(*options):
        command = [
            "refresh",
            f"{tmp_path}/feed",
            f"{tmp_path}/lake",
            "--cutoff",
            "2026-04-01",
        ]
        assert cli.main([*command, *options], spark) == 0
        return json.loads(capsys.readouterr().out)["layers_built"]

    assert run_refresh("--through", "silver") == ["bronze", "silver"]
    assert run_refresh() == ["gold", "serving"]
    assert run_refresh("--through", "bronze") == ["bronze"]


def test_cli_end_to_end(spark, data_dirs, tmp_path, capsys):
    def run_cli(*args):
        assert cli.main(list(args), spark) == 0
        return capsys.readouterr().out

    data_dir = data_dirs["awkward"]
    bronze, silver, gold, dashboard = (
        f"{tmp_path}/{name}" for name in ("b", "s", "g", "marks")
    )
    ingest_output = run_cli(
        "ingest",
        f"{data_dir}/service_requests.parquet",
        bronze,
        "--cutoff",
        "2026-04-01",
    )
    silver_output = run_cli("silver", bronze, silver, "--as-of", str(AS_OF))
    assert (
        json.loads(ingest_output)["total_records"]
        == json.loads(silver_output)["source_bronze_record_count"]
    )
    run_cli("gold", silver, gold)
    for layer, folder in (("bronze", bronze), ("silver", silver), ("gold", gold)):
        assert "false" not in run_cli("validate", layer, folder)

    run_cli("dashboard", gold, "--district", "7", "--output", dashboard)
    dashboard_df = spark.read.parquet(dashboard)
    assert dashboard_df.select("panel").distinct().count() == 12
    assert values(dashboard_df.filter("panel = 'top_districts'"), "label") == ["7"]
    assert "Monday" in run_cli("query", "heatmap_matrix", data_dir)
    assert "bronze_page_001.json" in run_cli("audit", "profile", bronze)

    merge_result = json.loads(
        run_cli("merge", f"{data_dir}/request_refetches.parquet", silver)
    )
    assert (
        json.loads(run_cli("trends", silver, gold))["days_recomputed"]
        == merge_result["days_rewritten"]
    )
    run_cli("backfill", bronze, silver, "2026-05-01", "2026-05-08")
    assert "false" not in run_cli("validate", "silver", silver)
    assert cli.main(["validate", "silver", f"{tmp_path}/nothing"], spark) == 1
