"""Test Bronze ingestion from table and HTTP feeds, resuming, and output validation."""

import gzip
import json
from datetime import datetime
from functools import partial
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from civiclake.bronze import audits
from civiclake.bronze.ingest import ingest_feed
from civiclake.bronze.table import BronzeTable
from civiclake.sources import feeds, http_feed
from civiclake.sources.feeds import TableFeed
from civiclake.sources.http_feed import FeedError, HttpFeed
from tests.support import (
    data_files,
    iso_timestamp,
    raw,
    record,
    scratch_entries,
    capture_stage_metrics,
    values,
)

CUTOFF = datetime(2026, 4, 1)
# Dummy URL and token, used only in tests.
URL = "https://feed.invalid/requests.json"
TOKEN = "made-up-token"


def remote_feed(record_count, request_log: Path, failing_offset=None):
    """Create a mock HTTP feed that serves numbered records and logs each requested offset."""

    def transport(url, headers):
        query = parse_qs(urlsplit(url).query)
        offset = int(query["$offset"][0])
        limit = int(query["$limit"][0])
        with request_log.open("a") as log:
            log.write(f"{offset}\n")
        keys = range(record_count)[offset : offset + limit]
        page = [{"unique_key": str(key), "created_date": "2026-04-01"} for key in keys]
        return (
            (500, "") if offset == failing_offset else (200, json.dumps(page, indent=2))
        )

    return HttpFeed(
        URL, TOKEN, parallel_pages=2, first_wait_seconds=0, transport=transport
    )


def scripted_feed(monkeypatch, *responses):
    """Return a mock feed that replays `responses` in order, and a log of its requests and sleeps."""
    events, remaining = [], list(responses)
    monkeypatch.setattr(http_feed, "sleep", events.append)

    def transport(url, headers):
        events.append("request")
        if isinstance(response := remaining.pop(0), Exception):
            raise response
        return response

    return HttpFeed(URL, TOKEN, transport=transport), events


def read_ingested_rows(spark, bronze_dir):
    df = BronzeTable(spark, str(bronze_dir)).read_with_positions()
    return values(df, "page", "position", "unique_key")


def test_table_feed_paginates_by_timestamp_then_string_key(
    spark, tmp_path, either_scale
):
    records = [record(key) for key in (None, 9, 10, 10, "")] + [
        record("at cutoff", created_date="2026-04-01"),
        record("later", created_date=iso_timestamp(days=1)),
        record("early", created_date="2026-03-31T23:59:59.999"),
        record("unreadable", created_date="04/17/2026"),
    ]
    feed = TableFeed(raw(spark, records), "export")
    manifest = ingest_feed(spark, feed, str(tmp_path), CUTOFF, 3)
    keys = ["at cutoff", "", "10", "10", "9", None, "later"]
    assert read_ingested_rows(spark, tmp_path) == [
        (i // 3 + 1, i % 3 + 1, key) for i, key in enumerate(keys)
    ]
    assert (manifest["total_pages"], manifest["total_records"]) == (3, 7)
    assert len(data_files(tmp_path)) == len(manifest["page_files"]) == 3


def test_page_boundaries_are_exact_with_skewed_timestamps(
    spark, tmp_path, either_scale
):
    # Per hour: (record count, number of seconds the records span from the start of the hour).
    hourly_distribution = [
        (900, 1_800),
        (900, 1_800),
        (1_400, 1_800),
        (1_500, 1),
        (3_500, 7),
        (1_100, 1_800),
    ]
    timestamps = [
        iso_timestamp(hours=hour, seconds=i * 13 % seconds)
        for hour, (count, seconds) in enumerate(hourly_distribution)
        for i in range(count)
    ]
    rows = [(timestamp, str(i * 7 % 601)) for i, timestamp in enumerate(timestamps)]
    expected = [
        (i // 1_500 + 1, i % 1_500 + 1, *row) for i, row in enumerate(sorted(rows))
    ]
    feed = TableFeed(
        raw(spark, [record(key, created_date=timestamp) for timestamp, key in rows]),
        "export",
    )

    def ingest_and_read():
        ingest_feed(spark, feed, str(tmp_path), CUTOFF, 1_500, resume=True)
        bronze_df = BronzeTable(spark, str(tmp_path)).read_with_positions()
        return values(bronze_df, "page", "position", "created_date", "unique_key")

    assert ingest_and_read() == expected
    (tmp_path / "_manifest.json").unlink()
    for page in (3, 6):
        truncate_page(tmp_path / f"page={page}")
    assert ingest_and_read() == expected
    assert len(data_files(tmp_path)) == 7


def test_rejected_ingest_restores_spark_conf(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "PARTITION_RECORDS", 1)
    (tmp_path / "notes.txt").touch()
    feed = TableFeed(raw(spark, [record()] * 9), "export")
    conf_before = spark.conf.getAll
    with pytest.raises(FileExistsError):
        ingest_feed(spark, feed, str(tmp_path), CUTOFF)
    assert spark.conf.getAll == conf_before


def test_ingest_passes_run_audit(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path))
    metadata = {"dataset": "Requests", "dataset_id": "r1"}
    feed = TableFeed(raw(spark, [record()] * 5), "export")
    manifest = ingest_feed(spark, feed, bronze.folder, CUTOFF, 2, **metadata)
    assert metadata.items() < manifest.items()
    assert manifest["page_files"] == values(bronze.as_page_files(), "file_name")
    audit_df = audits.validate_runs(bronze.as_page_files(), bronze.as_claim())
    assert values(audit_df) == [(1, 5, 5, 3, 3, 0, 0, 0, True)]


@pytest.mark.parametrize(("status", "attempts"), [(403, 1), (500, 3)])
def test_failed_first_request_preserves_previous_ingest(
    spark, tmp_path, status, attempts
):
    bronze_dir = tmp_path / "bronze"
    scratch_before = scratch_entries(spark)
    ingest_feed(spark, remote_feed(7, tmp_path / "log"), str(bronze_dir), CUTOFF, 3)
    state_before = data_files(bronze_dir), (bronze_dir / "_manifest.json").read_text()
    failing_feed = HttpFeed(
        URL, TOKEN, 2, first_wait_seconds=0, transport=lambda *_: (status, "")
    )
    with pytest.raises(FeedError, match=f"page 1 failed on attempt {attempts}"):
        ingest_feed(spark, failing_feed, str(bronze_dir), CUTOFF, 3)
    assert (
        data_files(bronze_dir),
        (bronze_dir / "_manifest.json").read_text(),
    ) == state_before
    assert scratch_entries(spark) == scratch_before


def test_audit_detects_overlap_between_ingested_pages(spark, tmp_path):
    feed = TableFeed(
        raw(spark, [record(key, descriptor="a\nb") for key in (1, 2, 2)]), "export"
    )
    ingest_feed(spark, feed, str(tmp_path), CUTOFF, 2)
    overlaps_df = audits.page_overlaps(
        BronzeTable(spark, str(tmp_path)).as_page_files()
    )
    assert values(overlaps_df) == [
        (1, "2", 2, 2, "bronze_page_001.json", "bronze_page_002.json")
    ]


def test_records_are_ingested_unchanged(spark, tmp_path):
    point = {"type": "Point", "coordinates": [-42.3444203, 36.592914]}
    raw_df = raw(
        spark, [record(" 1", borough="\xa0vellø\n", descriptor='"a"', location=point)]
    )
    ingest_feed(spark, TableFeed(raw_df, "export"), str(tmp_path), CUTOFF)
    (page_file,) = data_files(tmp_path)
    payload = gzip.decompress((tmp_path / page_file).read_bytes())
    assert json.loads(payload) == raw_df.first().asDict(recursive=True)


@pytest.mark.parametrize(("records", "pages"), [(7, 3), (6, 2), (0, 0)])
def test_remote_ingest_stops_at_short_page_and_removes_stale_pages(
    spark, tmp_path, records, pages
):
    bronze_dir = tmp_path / "bronze"
    (bronze_dir / "page=9").mkdir(parents=True)
    (bronze_dir / "page=9" / "part-old.json").write_text('{"unique_key": "stale"}\n')
    manifest = ingest_feed(
        spark, remote_feed(records, tmp_path / "log"), str(bronze_dir), CUTOFF, 3
    )
    assert read_ingested_rows(spark, bronze_dir) == [
        (i // 3 + 1, i % 3 + 1, str(i)) for i in range(records)
    ]
    assert manifest["total_pages"] == pages
    assert all(check.passed for check in BronzeTable(spark, str(bronze_dir)).validate())
    assert TOKEN not in json.dumps(manifest)


def test_resume_fetches_only_missing_and_truncated_pages(spark, tmp_path):
    bronze_dir = tmp_path / "bronze"
    with pytest.raises(FeedError, match="page 4 failed on attempt 3"):
        ingest_feed(
            spark, remote_feed(14, tmp_path / "first", 9), str(bronze_dir), CUTOFF, 3
        )
    assert (tmp_path / "first").read_text().split().count("9") == 3
    assert not BronzeTable(spark, str(bronze_dir)).is_complete()
    truncate_page(bronze_dir / "page=2")
    files_before = data_files(bronze_dir)

    feed = remote_feed(14, tmp_path / "second")
    manifest = ingest_feed(spark, feed, str(bronze_dir), CUTOFF, 3, resume=True)

    assert sorted(map(int, (tmp_path / "second").read_text().split())) == [3, 9, 12, 15]
    unchanged_files = dict(files_before.items() & data_files(bronze_dir).items())
    assert sorted(str(Path(file).parent) for file in unchanged_files) == [
        "page=1",
        "page=3",
    ]
    assert [key for _, _, key in read_ingested_rows(spark, bronze_dir)] == [
        str(key) for key in range(14)
    ]
    assert manifest["total_records"] == 14


def test_resume_from_table_shuffles_only_rows_near_missing_pages(spark, tmp_path):
    records = [
        record(key, created_date=iso_timestamp(minutes=key // 10))
        for key in range(8_000)
    ]
    feed = TableFeed(raw(spark, records), "export")
    ingest = partial(
        ingest_feed, spark, feed, str(tmp_path), CUTOFF, 1_000, resume=True
    )
    ingest()
    (tmp_path / "_manifest.json").unlink()
    truncate_page(tmp_path / "page=5")
    assert (
        max(
            stage.shuffleWriteRecords()
            for stage in capture_stage_metrics(spark, ingest)
        )
        == 1_200
    )
    assert read_ingested_rows(spark, tmp_path) == [
        (i // 1000 + 1, i % 1000 + 1, str(i)) for i in range(8_000)
    ]


def test_resume_replaces_corrupt_files_and_keeps_uncompressed_files(
    spark, tmp_path, either_scale
):
    records = [
        record(f"{key:02}", created_date=iso_timestamp(hours=key // 7))
        for key in range(24)
    ]
    feed = TableFeed(raw(spark, records), "export")
    bronze = BronzeTable(spark, str(tmp_path))
    ingest_feed(spark, feed, bronze.folder, CUTOFF, 3)
    (tmp_path / "_manifest.json").unlink()
    (first_page_file,) = (tmp_path / "page=1").glob("part-*")
    first_page_file.rename(first_page_file.with_suffix(""))
    rewrite_page_bytes(tmp_path / "page=1", gzip.decompress)
    # Simulate file corruption. Pages 2, 3 and 7 still contain all their records.
    rewrite_page_bytes(tmp_path / "page=2", lambda data: data[:-1])
    rewrite_page_bytes(
        tmp_path / "page=3", lambda data: data[:-8] + bytes(4) + data[-4:]
    )
    rewrite_page_bytes(tmp_path / "page=4", lambda data: data[: len(data) // 2])
    rewrite_page_bytes(tmp_path / "page=6", lambda data: b"")
    rewrite_page_bytes(
        tmp_path / "page=7",
        lambda data: gzip.compress(gzip.decompress(data) + b"noise\n"),
    )
    files_before = data_files(tmp_path)

    ingest_feed(spark, feed, bronze.folder, CUTOFF, 3, resume=True)

    unchanged_files = dict(files_before.items() & data_files(tmp_path).items())
    assert sorted(str(Path(file).parent) for file in unchanged_files) == [
        "page=1",
        "page=5",
        "page=8",
    ]
    assert read_ingested_rows(spark, tmp_path) == [
        (i // 3 + 1, i % 3 + 1, f"{i:02}") for i in range(24)
    ]
    assert all(check.passed for check in bronze.validate())


def test_resume_with_different_page_size_restarts_ingest(spark, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    request_log = tmp_path / "log"
    with pytest.raises(FeedError):
        ingest_feed(
            spark, remote_feed(9, request_log, failing_offset=4), bronze_dir, CUTOFF, 2
        )
    ingest_feed(spark, remote_feed(3, request_log), bronze_dir, CUTOFF, 4, resume=True)
    assert read_ingested_rows(spark, bronze_dir) == [
        (1, 1, "0"),
        (1, 2, "1"),
        (1, 3, "2"),
    ]


def test_validation_detects_truncated_page(spark, tmp_path):
    bronze_dir = tmp_path / "bronze"
    ingest_feed(spark, remote_feed(2, tmp_path / "log"), str(bronze_dir), CUTOFF, 3)
    truncate_page(bronze_dir / "page=1")
    checks = BronzeTable(spark, str(bronze_dir)).validate()
    assert [check.name for check in checks if not check.passed] == [
        "record_count",
        "damaged_lines",
    ]


def test_feed_without_token_fails_before_any_request(monkeypatch):
    monkeypatch.delenv(http_feed.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(FeedError, match="token"):
        HttpFeed(URL)


def test_request_includes_cutoff_order_and_offset(monkeypatch):
    monkeypatch.setenv(http_feed.TOKEN_ENV_VAR, TOKEN)

    def transport(url, headers):
        assert headers == {"X-App-Token": TOKEN}
        assert parse_qs(urlsplit(url).query) == {
            "$where": ["created_date >= '2026-04-01T00:00:00'"],
            "$order": ["created_date ASC, unique_key ASC"],
            "$limit": ["50"],
            "$offset": ["100"],
        }
        return 200, '[\n  {\n    "a": 1.50,\n    "b": {"c": "}, {\\n"}\n  },\n  {}\n]'

    records = HttpFeed(URL, transport=transport).fetch_page(CUTOFF, 50, page=3)
    assert records == ['{"a": 1.50,"b": {"c": "}, {\\n"}}', "{}"]


def test_transient_failures_are_retried_with_exponential_backoff(monkeypatch):
    feed, events = scripted_feed(monkeypatch, (429, ""), TimeoutError(), (200, "[]"))
    assert feed.fetch_page(CUTOFF, 3, 1) == []
    assert events == ["request", 1, "request", 2, "request"]


@pytest.mark.parametrize("reply", [(403, ""), (200, '{"error": true}'), (200, "[{")])
def test_non_transient_failures_are_not_retried(monkeypatch, reply):
    feed, events = scripted_feed(monkeypatch, reply)
    with pytest.raises(FeedError):
        feed.fetch_page(CUTOFF, 3, 1)
    assert events == ["request"]


def truncate_page(page_dir: Path) -> None:
    """Truncate a page file to simulate a write interrupted during the last record."""
    rewrite_page_bytes(page_dir, lambda data: data[:-9])


def rewrite_page_bytes(page_dir: Path, transform) -> None:
    """Apply `transform` to a page file's bytes and delete its CRC file to avoid checksum errors."""
    (file,) = page_dir.glob("part-*")
    file.write_bytes(transform(file.read_bytes()))
    (page_dir / f".{file.name}.crc").unlink(missing_ok=True)
