"""Whitespace trimming and label normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's trim() removes only spaces.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    # Trim cost grows with the number of trim characters, so use the shorter list for ASCII text.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(text, F.when(is_ascii, ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def strip_to_null(text: Column) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def clean_label(text: Column) -> Column:
    """Trim a status, agency or complaint label, replacing null with `Unknown`.

    Case is preserved because it is meaningful to agencies.
    """
    return F.coalesce(strip(text), F.lit("Unknown"))


def clean_borough(text: Column) -> Column:
    """Trim and uppercase the borough, replacing null or blank values with `UNSPECIFIED`."""
    return F.coalesce(F.upper(strip_to_null(text)), F.lit("UNSPECIFIED"))


def clean_channel(text: Column) -> Column:
    """Trim and uppercase the reporting channel, replacing nulls (but not blanks) with `UNKNOWN`."""
    return F.coalesce(F.upper(strip(text)), F.lit("UNKNOWN"))


def clean_address(text: Column) -> Column:
    """Trim and uppercase the street address, returning null if it is missing or blank."""
    return F.upper(strip_to_null(text))


def normalize_label(label: Column) -> Column:
    """Uppercase the label and collapse whitespace so that case and spacing variants match."""
    return F.regexp_replace(F.upper(label), f"{WHITE_SPACE_PATTERN}+", " ")
