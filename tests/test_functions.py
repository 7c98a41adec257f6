"""Test column expressions on inputs that lenient or timezone-aware implementations mishandle."""

import math
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from civiclake.functions import buckets, json_pages, measures, parsing, text, times
from civiclake.snapshot import AS_OF
from civiclake.sources.tables import local_table


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each dictionary key to its value."""

    def assert_maps(column_fn, cases, data_type="string"):
        input_df = local_table(spark, zip(cases), f"value {data_type}")
        outputs = (
            input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, outputs, strict=True)) == cases

    return assert_maps


def test_strip_removes_exactly_unicode_whitespace(check):
    cases = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    check(
        text.strip,
        cases | {"\u200ba\x1f": "\u200ba\x1f", " à\xa0": "à", "\t": "", None: None},
    )


def test_label_cleaners_handle_null_and_blank_values(check):
    check(text.clean_label, {None: "Unknown", " ": "", " Lamp dark\t": "Lamp dark"})
    check(text.clean_channel, {None: "UNKNOWN", " ": "", " online": "ONLINE"})
    check(
        text.clean_borough,
        {None: "UNSPECIFIED", "\xa0": "UNSPECIFIED", "straße": "STRASSE"},
    )
    check(text.strip_to_null, {None: None, " ": None, " 00501 ": "00501"})


def test_parse_time_accepts_valid_timestamps(check):
    expected = datetime(2026, 3, 8, 2, 30)
    check(
        parsing.parse_time,
        {
            "2026-03-08T02:30:00.000": expected,
            "\xa02026-03-08 02:30\n": expected,
            "2026-03-08T02:30:00-05:00": expected,
            "2026-03-08T02:30:00.000001Z": expected.replace(microsecond=1),
            "2024-02-29": datetime(2024, 2, 29),
            "0001-01-01T00:00:00.000": datetime.min,
        },
    )


def test_parse_time_returns_null_for_invalid_timestamps(check):
    dates = [
        "",
        "2026",
        "2026-4-1",
        "04/17/2026",
        "2026-02-30",
        "0000-01-01",
        "2026-04-01Z",
    ]
    time_parts = [
        "",
        "08",
        "24:00",
        "08:60",
        "23:59:60",
        "08:00:00.",
        "08:00:00.1234567",
        "08:00 UTC",
    ]
    invalid = (
        dates
        + [f"2026-04-01T{time_part}" for time_part in time_parts]
        + ["２０２６-04-01", None]
    )
    check(parsing.parse_time, dict.fromkeys(invalid))


def test_parse_time_fast_path_rejects_malformed_input(check):
    def parse_reference(value):
        pattern = r"\s*(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)(Z|[+-]\d\d:\d\d)?\s*"
        try:
            return datetime.fromisoformat(re.fullmatch(pattern, value)[1])
        except (TypeError, ValueError):
            return None

    # Generate corrupted test inputs by overwriting random characters in a valid timestamp.
    rng = random.Random(1)
    fuzz_inputs = ["20260-5-07T15:18:38.000", "2026-05-07T15:18:38.UTC"]
    for _ in range(4000):
        characters = list("2026-05-07T15:18:38.250")
        for index in rng.sample(range(23), rng.choice([1, 2])):
            characters[index] = rng.choice("019 T:-+.Z\x01")
        fuzz_inputs.append("".join(characters))
    check(parsing.parse_time, {value: parse_reference(value) for value in fuzz_inputs})


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"07": 7, " -42.5\xa0": -42.5, "+.5": 0.5, "5.": 5, "1E-2": 0.01}
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "7d",
        "36,5",
        "0x1p3",
        "1e999",
        ".",
        "",
        "٧",
        None,
    ]
    check(parsing.parse_number, valid | dict.fromkeys(invalid))


def test_parse_number_fast_path_rejects_malformed_input(check):
    def parse_reference(value):
        is_decimal = re.fullmatch(
            r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", value
        )
        return float(value) if is_decimal and math.isfinite(float(value)) else None

    # Generate random number-like strings to fuzz the parser.
    rng = random.Random(1)
    alphabet = "000117..+-eEXxpdf_, \xa0\x01٧"
    fuzz_inputs = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(20_000)
    ]
    check(
        parsing.parse_number,
        {value: parse_reference(value) for value in [*fuzz_inputs, "0X1P3"]},
    )


def test_parse_whole_number_is_exact(check):
    valid = {
        "07": 7,
        " 7.0": 7,
        "70e-1": 7,
        "-.0": 0,
        "1e18": 10**18,
        f"7.{'0' * 60}": 7,
    }
    boundary_cases = {
        f"{2**63 - 1}.0": 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**53 + 1): 2**53 + 1,
    }
    invalid = [
        "7.5",
        "7d",
        "",
        str(2**63),
        "1e19",
        "1e-30",
        f"7.{'0' * 30}1",
        "1e99999999999",
    ]
    invalid += [f"6.{'9' * 19}", f"6.{'9' * 25}", f"0.{'9' * 19}", "0.4", "0e"]
    check(parsing.parse_whole_number, valid | boundary_cases | dict.fromkeys(invalid))


def test_durations_ignore_daylight_saving(check):
    start = times.timestamp_ntz_literal(datetime(2026, 3, 8, 1))
    cases = {datetime(2026, 3, 8, 2, 30): 1.5, datetime(2026, 3, 8, 4): 3.0}
    check(lambda end: times.hours_between(start, end), cases, "timestamp_ntz")


def test_resolution_buckets_include_their_upper_bound(check):
    cases = {
        0: "<1h",
        1: "<1h",
        1.001: "1-24h",
        24: "1-24h",
        168: "1-7d",
        168.001: ">7d",
    }
    check(buckets.resolution_bucket, cases | {None: "unresolved"}, "double")


def test_age_buckets_count_completed_days(check):
    ages = {-1e-9: "nan", 0: "<1d", 47.99: "<1d", 48: "1-7d", 191: "1-7d", 192: "7-30d"}
    ages |= {
        31 * 24 - 1: "7-30d",
        31 * 24: "30-90d",
        91 * 24 - 1: "30-90d",
        91 * 24: ">90d",
    }
    cases = {AS_OF - timedelta(hours=hours): label for hours, label in ages.items()}
    check(
        lambda created_at: buckets.age_bucket(created_at, AS_OF), cases, "timestamp_ntz"
    )


def test_round_half_even_rounds_the_scaled_double(check):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        0.545: 0.55,
        1.005: 1.0,
        float("inf"): float("inf"),
    }
    check(lambda value: measures.round_half_even(value, 2), cases, "double")


def test_page_must_be_a_single_json_array_of_objects(check):
    # Synthetic malformed pages.
    wrong_shape = ["", "null", "{}", '"[]"', "[1]", "[null]", "[[]]", "[{}, 2]"]
    bad_syntax = ["[{}", "[{},]", "[{}] x", "[{}][]", "[{}],[]", "[{}]]"]
    bad_syntax += ["[{'a': 1}]", '[{"a": NaN}]']
    bad_syntax += [
        '[{"a":1}],[]]',
        '[{"a":1}],[{"b":2}]] junk',
        "[{}]]} junk",
        '[{}]], "x": [',
    ]
    bad_syntax += ['[{}]], "body": [[{}]', '[{}]], "end": []} junk']
    valid = {"[]": 0, ' [\n{"a": {"b": [1]}}, {}\n]\n': 2}
    check(json_pages.page_record_count, valid | dict.fromkeys(wrong_shape + bad_syntax))


def test_parse_page_records_preserves_value_text(check):
    numbers = [
        "7",
        "7.50",
        "-0",
        "1e3",
        "105999344.0",
        "123456789012345678901234567890",
    ]
    cases = {f'[{{"key" : {number}}}]': number for number in numbers} | {
        r'[{"key": "say \"a\": 1.50, \u00e9"}]': 'say "a": 1.50, é',
        '[{"key": ": 1.50,"}]': ": 1.50,",
        '[{"key": null, "KEY": "x", "inner": {"key": "y"}}]': None,
        '[{"key": 01.5}]': None,
    }
    check(lambda body: json_pages.parse_page_records(body, ("key",))[0]["key"], cases)
