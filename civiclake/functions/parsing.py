"""Strict parsers for the timestamps and numbers that the feed sends as strings.

Spark's casts are lenient: they accept `2026` as a timestamp and `NaN` or `7d` as numbers. Each
parser therefore validates the format first and returns null for invalid input. Parsing dominates
the cost of cleaning, so the feed's usual format is handled by a cheaper fast path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.text import WHITE_SPACE, WHITE_SPACE_PATTERN

_PADDING = f"{WHITE_SPACE_PATTERN}*+"
_END = rf"{_PADDING}\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_ZONE = r"Z|[+-]\d\d:\d\d"
_TIME = rf"^{_PADDING}({_DATE}(?:[T ]{_CLOCK}|(?={_END})))(?:{_ZONE})?{_END}"
_NUMBER = rf"^{_PADDING}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_END}"
_DIGITS = "0123456789"
_ZERO = rf"^{_PADDING}[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)?{_END}"
# A 64-bit integer has at most 19 significant digits, which a decimal can hold without rounding.
_SHORT_NUMBER = rf"^(?![^1-9eE]*+[1-9](?:\.?\d){{18}}[.0]*+[1-9]){_NUMBER}"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as `timestamp_ntz`, ignoring any time zone suffix."""
    # Fast path for `20yy-MM-ddTHH:mm:ss.SSS`. Between the positions checked here, the cast
    # accepts only two-digit fields.
    use_fast_path = (
        (F.octet_length(text) == 23)
        & text.startswith("20")
        & (F.substring(text, 5, 1) == "-")
        & (F.btrim(F.substring(text, 20, 4), F.lit(_DIGITS)) == ".")
    )
    validated_text = F.when(use_fast_path, text).otherwise(
        _extract_or_null(text, _TIME)
    )
    return validated_text.try_cast("timestamp_ntz")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Sign, decimal point and exponent are optional."""
    # If the string starts with a sign, point or digit and ends with a digit, the cast accepts
    # only decimal and hex numbers.
    has_numeric_ends = text.between("+", ":") & F.substring(text, -1, 1).between(
        "0", "9"
    )
    use_fast_path = has_numeric_ends & ~text.contains("x") & ~text.contains("X")
    validated_text = F.when(use_fast_path, text).when(
        text.rlike(_NUMBER), F.btrim(text, F.lit(WHITE_SPACE))
    )
    number = validated_text.try_cast("double")
    # Modulo infinity preserves finite values and turns an overflow into NaN, with a single parse.
    return F.nanvl(number % float("inf"), F.lit(None))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer from any decimal notation, such as `07`, `7.0` or `70e-1`."""
    decimal_value = _extract_or_null(text, _SHORT_NUMBER).try_cast("decimal(38,19)")
    integer_part = _extract_or_null(
        decimal_value.cast("string"), r"^(-?[1-9]\d*)\.0+\z"
    )
    use_fast_path = F.btrim(text, F.lit(_DIGITS)) == ""
    integer_text = (
        F.when(use_fast_path, text).when(text.rlike(_ZERO), "0").otherwise(integer_part)
    )
    return integer_text.try_cast("bigint")


def _extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if the pattern does not match.

    regexp_extract() would return '' instead, and the resulting failed cast is slow.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
