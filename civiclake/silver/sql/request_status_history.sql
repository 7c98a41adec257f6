-- uses: clean_versions
WITH marked AS (
    SELECT *, [status, agency] IS DISTINCT FROM lag([status, agency]) OVER w AS is_change
    FROM clean_versions
    WINDOW w AS (PARTITION BY unique_key ORDER BY fetched_at, refetch_id)
), numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER w)::INT AS period_number
    FROM marked
    WINDOW w AS (PARTITION BY unique_key ORDER BY fetched_at, refetch_id)
)
SELECT
    unique_key, period_number, status, agency,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY unique_key ORDER BY period_number) AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS version_count
FROM numbered
GROUP BY unique_key, period_number, status, agency
