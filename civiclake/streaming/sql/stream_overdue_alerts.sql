-- uses: clean_versions
WITH held AS (
    SELECT
        *,
        lead(fetched_at) OVER w AS replaced_at,
        max(fetched_at) OVER () AS clock
    FROM clean_versions
    WINDOW w AS (PARTITION BY unique_key ORDER BY fetched_at, refetch_id)
)
SELECT
    unique_key, refetch_id, agency, due_date,
    greatest(due_date, fetched_at) AS alert_at,
    bool_or(replaced_at IS NULL) OVER (PARTITION BY unique_key) AS still_overdue
FROM held
WHERE NOT is_closed AND due_date < coalesce(replaced_at, clock)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at, refetch_id) = 1
