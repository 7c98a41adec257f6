-- uses: parsed_records of service_requests
SELECT
    raw.unique_key,
    created_time AS created_at,
    row_number() OVER (ORDER BY created_time, raw.unique_key NULLS LAST) - 1 AS row_index
FROM parsed_records
WHERE created_time >= TIMESTAMP '2026-04-01'
