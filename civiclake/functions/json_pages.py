"""Parse pages from the source feed. Each page is a single JSON array of objects."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

PAGE_FILE_PREFIX = "bronze_page_"
PAGE_FILE_SUFFIX = ".json"
PAGE_FILE_FORMAT = f"{PAGE_FILE_PREFIX}%03d{PAGE_FILE_SUFFIX}"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches the end of a field name followed by a number whose text may not round-trip when parsed.
_LOSSY_NUMBER_PATTERN = (
    r'("(?<=\w")\s*+:\s*+)(?=-0|-?\d++[.eE])'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])"
)


def is_page_file(file_name: Column) -> Column:
    """Check for a page file name, since Bronze directories also contain unrelated files."""
    return file_name.startswith(PAGE_FILE_PREFIX) & file_name.endswith(PAGE_FILE_SUFFIX)


def parse_page_records(body: Column, fields: tuple[str, ...]) -> Column:
    """Return the page's records with the given fields as strings, or null if it is malformed.

    JSON numbers keep their original text. By default, Spark would turn `1.50` into `1.5`.
    """
    quoted_body = F.regexp_replace(body, _LOSSY_NUMBER_PATTERN, '$1"$2"')
    return _parse_page(
        quoted_body, StructType([StructField(f, StringType()) for f in fields])
    )


def page_record_count(body: Column) -> Column:
    """Return the number of records in the page, or null if it is malformed."""
    return F.array_size(_parse_page(body, StructType())).cast("bigint")


def parse_page_field_names(body: Column) -> Column:
    """Return the distinct field names of each record, or null if the page is malformed."""
    records = _parse_page(body, MapType(StringType(), StringType()))
    return F.transform(records, lambda record: F.array_distinct(F.map_keys(record)))


def _parse_page(body: Column, record_type: DataType) -> Column:
    """Parse the body as exactly one JSON array of objects, returning null for anything else.

    from_json() treats a single object as a one-element array and ignores trailing content. To
    reject both, the body is wrapped in an object whose last key is a random sentinel. The body was
    fully consumed only if the parsed wrapper has exactly the expected keys and holds one array.
    """
    sentinel_key = uuid.uuid4().hex
    wrapped_body = F.concat(
        F.lit('{"body": ['), body, F.lit(f'], "{sentinel_key}": []}}')
    )
    wrapper_schema = MapType(StringType(), ArrayType(ArrayType(record_type)))
    parsed = F.from_json(wrapped_body, wrapper_schema, _STRICT_JSON)

    def validate_and_unwrap(wrapper: Column) -> Column:
        is_fully_parsed = (F.map_keys(wrapper) == F.lit(["body", sentinel_key])) & (
            F.size(wrapper["body"]) == 1
        )
        records = F.get(wrapper["body"], 0)
        return F.when(is_fully_parsed & F.forall(records, F.isnotnull), records)

    # Bind the result to a lambda variable so the optimizer does not re-parse it per reference.
    return F.transform(F.array(parsed), validate_and_unwrap)[0]
