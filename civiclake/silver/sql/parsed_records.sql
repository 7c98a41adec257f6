-- Every record of `input_rows` with its labels stripped and its times and numbers read.
WITH stripped AS (
    SELECT
        raw,
        regexp_replace(
            COLUMNS(
                '^(.*_date|agency.*|complaint_type|descriptor|status|borough|council_district'
                || '|incident_zip|latitude|longitude|open_data_channel_type)$'
            ),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        )
    FROM input_rows AS raw
), matched AS (
    SELECT
        *,
        regexp_extract(
            COLUMNS('^(.*)_date$'),
            '^\d{4}-\d\d-\d\d'
            || '([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?$'
        ) AS "\1_text",
        regexp_extract(
            COLUMNS('^(latitude|longitude|council_district)$'),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS "\1_digits"
    FROM stripped
)
SELECT
    *,
    try_cast(
        regexp_replace(COLUMNS('^(.*)_text$'), '^0000.*|(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP
    ) AS "\1_time",
    CASE WHEN isfinite(try_cast(COLUMNS('^(.*)_digits$') AS DOUBLE))
        THEN try_cast(COLUMNS('^(.*)_digits$') AS DOUBLE)
    END AS "\1_number",
    CASE WHEN try_cast(council_district_digits AS DOUBLE) % 1 = 0
        THEN try_cast(council_district_digits AS BIGINT)
    END AS district
FROM matched
