-- uses: clean_versions
SELECT
    unique_key, refetch_id, fetched_at, status, agency, closed_date, is_closed,
    min(fetched_at) OVER request AS first_fetched_at,
    count(*) OVER request AS version_count,
    bool_or(is_closed) OVER request AND NOT is_closed AS reopened
FROM clean_versions
WINDOW request AS (PARTITION BY unique_key)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, refetch_id DESC) = 1
