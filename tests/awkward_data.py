"""A small edge-case dataset with dirty values, ties, duplicates, hot keys and boundary values.

All data, including the corrupt pages, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from civiclake.schemas import SOURCE_FIELDS
from civiclake.snapshot import AS_OF
from tests.support import iso_timestamp

_SOURCE_FIELD_TYPES = dict.fromkeys(SOURCE_FIELDS, pa.string())
_POINT_TYPE = pa.struct({"type": pa.string(), "coordinates": pa.list_(pa.float64())})
_SCHEMAS = {
    "service_requests": {
        **_SOURCE_FIELD_TYPES,
        "incident_address": pa.string(),
        "location": _POINT_TYPE,
    },
    "request_refetches": {
        "refetch_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        **_SOURCE_FIELD_TYPES,
    },
    "bronze_files": {
        "file_id": pa.int64(),
        "run_id": pa.int64(),
        "file_name": pa.string(),
        "body": pa.string(),
    },
    "bronze_manifests": {
        "run_id": pa.int64(),
        "total_pages": pa.int64(),
        "total_records": pa.int64(),
        "page_files": pa.list_(pa.string()),
    },
    "dashboard_filters": {
        "filter_id": pa.int64(),
        "districts": pa.list_(pa.int64()),
        "complaint_types": pa.list_(pa.string()),
        "date_from": pa.date32(),
        "date_to": pa.date32(),
    },
    "data_dictionary": {"field_name": pa.string(), "allowed_value": pa.string()},
}

_TIMESTAMPS = [
    datetime(202, 5, 1),
    datetime(1969, 12, 31, 23),
    datetime(2026, 3, 8, 1),
    datetime(2026, 3, 31, 21),
    datetime(2026, 5, 1),
    datetime(2026, 5, 8),
    datetime(2026, 5, 14, 21),
    *[AS_OF - timedelta(days=days) for days in (91, 31, 30, 8, 2, 0)],
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "2026",
    "04/17/2026",
    "2026-02-30",
    "2026-05-01T24:00:00.000",
]
_LABELS = {
    "agency": ["ROAD"] * 5 + ["road", " BINS", "BINS", "", None],
    "agency_name": ["Roads", "Roads", "Roads ", "Roads  Dept", "ROADS DEPT", None],
    "complaint_type": ["Crater"] * 6
    + ["crater", "\xa0Crater\n", "Café", "Cafe\u0301", " ", None],
    "descriptor": ["Deep", "deep", "", None],
    "status": ["Closed"] * 4 + ["Closed\t", "closed", "Open", "Pending", "", None],
    "borough": ["North", " north", "vellø", "\u3000", None],
    "council_district": ["07"] * 4
    + ["7.0", " 8 ", "1e1", "-3", "0", "7.5", "7d", "NaN", None],
    "community_board": ["01 A", "02 B", " 01 A", "", None],
    "incident_zip": ["00501", " 00501", "501", "n/a", "1", "2", "3", "4", " ", None],
    "open_data_channel_type": ["ONLINE", "online ", "PHONE", "", None],
}
_CORRUPT_PAGES = [
    "[",
    '[{"unique_key": "1"}',
    "[{}] x",
    "[{}][]",
    '{"error": 1}',
    "[1]",
    "[null]",
]
_FILTERS = [
    (None, None, None, None),
    ([None], [" ", "\xa0", None], date(2026, 5, 1), date(2026, 5, 1)),
    (
        [7, 7, -3, None],
        ["Crater", "Crater", "", "Café"],
        date(1969, 1, 1),
        date(2026, 7, 12),
    ),
    ([999], ["Crater ", "x' OR '1'='1"], None, None),
    ([], ["Unknown", "crater"], None, date(2026, 6, 13)),
    ([0, 10], [], date(2026, 6, 1), date(2025, 6, 1)),
]
_DICTIONARY = [
    ("agency", "ROAD"),
    ("agency", "ROAD"),
    ("agency", "RETIRED"),
    ("agency", None),
    ("status", " Closed"),
    ("descriptor", "Deep"),
]


def write(data_dir: Path, requests: int = 600, seed: int = 1) -> str:
    """Generate all tables, write them to `data_dir` and return its path."""
    rng = random.Random(seed)
    records = _with_duplicates(
        rng, [_random_record(rng, requests) for _ in range(requests)]
    )
    refetch_ids = rng.sample(range(requests), requests // 2)
    versions = [
        {
            "refetch_id": refetch_id,
            "fetched_at": AS_OF + timedelta(hours=6 * rng.randrange(6)),
            **_random_record(rng, requests // 8),
        }
        for refetch_id in refetch_ids
    ]
    files, manifests = _random_bronze_runs(rng, runs=requests // 50)
    tables = {
        "service_requests": records,
        "request_refetches": _with_duplicates(rng, versions),
        "bronze_files": [(file_id, *file) for file_id, file in enumerate(files)],
        "bronze_manifests": manifests,
        "dashboard_filters": [
            (filter_id, *values) for filter_id, values in enumerate(_FILTERS)
        ],
        "data_dictionary": _DICTIONARY,
    }
    return write_tables(data_dir, tables)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write tables of tuple or dict rows to `data_dir` as Parquet and return its path."""
    for name, rows in tables.items():
        columns = _SCHEMAS[name]
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_record(rng: random.Random, keys: int) -> dict:
    choice = rng.choice
    created = choice(_TIMESTAMPS) + timedelta(
        hours=choice([0, 0, 1.5, 3, 6, 9, 15.001])
    )

    def random_timestamp(*hour_offsets: float) -> str | None:
        iso = iso_timestamp(created, hours=choice(hour_offsets))
        variants = [iso] * 5 + [
            f" {iso}Z",
            f"{iso[:16]}+02:00",
            iso.replace("T", " "),
            iso[:10],
        ]
        return choice(_INVALID_TIMESTAMPS if rng.random() < 0.1 else variants)

    latitude, longitude = (
        base + rng.randrange(-12, 12) / 8192 for base in (36.5, -42.5)
    )
    points = [
        [longitude, latitude],
        [latitude, longitude],
        [1.0, 2.0],
        [1.0],
        [float("nan"), 1.0],
    ]
    return {
        "unique_key": choice(
            [str(rng.randrange(keys))] * 9 + ["hot"] * 5 + ["", " 1", None]
        ),
        "created_date": random_timestamp(0),
        "closed_date": random_timestamp(-1, 0, 1, 1.37, 24, 24.0013, 168, 169, 800),
        "due_date": random_timestamp(-5, 0, 24, 48, 60, 240),
        "resolution_action_updated_date": random_timestamp(-1, 0, 24, 48),
        **{field: choice(labels) for field, labels in _LABELS.items()},
        "latitude": choice(
            [repr(latitude)] * 14 + ["36.4", "0", "90.5", "inf", "36,5", None]
        ),
        "longitude": choice([repr(longitude)] * 14 + ["-42.3", "-180", "1e999", None]),
        "incident_address": choice(
            ["1 Hot Row"] * 3 + [" 1 HOT ROW", "2 Lane", "\t", None]
        ),
        "location": choice(
            [None, *[{"type": "Point", "coordinates": point} for point in points]]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rows[:20] + rows[20:21] * 40
    rng.shuffle(rows)
    return rows


def _random_bronze_runs(
    rng: random.Random, runs: int
) -> tuple[list[tuple], list[tuple]]:
    files = [(-1, "bronze_page_.json", "[]"), (-2, "BRONZE_PAGE_1.json", "[{}]")]
    manifests = [(-3, 0, 0, []), (-2, 1, 1, ["BRONZE_PAGE_1.json", None])]
    for run_id in range(runs):
        names = [
            f"bronze_page_{page}.json" for page in ("001", "002", "002", "3 a+b%20")
        ]
        pages = [
            [_random_page_record(rng) for _ in range(rng.randrange(5))] for _ in names
        ]
        files += [
            (run_id, name, json.dumps(page, indent=2))
            for name, page in zip(names, pages)
        ]
        files.append((run_id, "bronze_page_004.json.tmp", "[{}]"))
        if run_id < len(_CORRUPT_PAGES):
            files.append((run_id, "bronze_page_004.json", _CORRUPT_PAGES[run_id]))
        if run_id % 5:
            expected_records = sum(map(len, pages)) + rng.choice([0, 0, -1, 1])
            manifests.append(
                (run_id, 3, expected_records, names[:2] * 2 + ["bronze_page_009.json"])
            )
    return files, manifests


def _random_page_record(rng: random.Random) -> dict:
    fields = {
        **_random_record(rng, keys=4),
        "Status": "Closed",
        "crew": {"status": "Closed"},
    }
    if rng.random() < 0.3:
        fields |= {
            "unique_key": rng.randrange(4),
            "council_district": 7.0,
            "latitude": 36.25,
        }
    return {name: value for name, value in fields.items() if rng.random() < 0.85}
