-- uses: silver_rows
WITH profiles AS (
    SELECT {
        row_count: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        low: min(COLUMNS(*))::TEXT,
        high: max(COLUMNS(*))::TEXT,
        is_number: typeof(min(COLUMNS(*))) IN ('INTEGER', 'BIGINT', 'DOUBLE'),
        is_time: typeof(min(COLUMNS(*))) IN ('DATE', 'TIMESTAMP')
    }
    FROM silver_rows
)
SELECT
    column_name, p.row_count, p.null_count, p.distinct_count,
    if(p.is_number, p.low, NULL)::DOUBLE AS min_number,
    if(p.is_number, p.high, NULL)::DOUBLE AS max_number,
    if(p.is_time, p.low, NULL)::TIMESTAMP AS min_time,
    if(p.is_time, p.high, NULL)::TIMESTAMP AS max_time
FROM profiles UNPIVOT (p FOR column_name IN (COLUMNS(*)))
