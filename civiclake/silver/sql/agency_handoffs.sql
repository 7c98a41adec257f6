-- uses: clean_versions
WITH steps AS (
    SELECT *, lag(upper(agency)) OVER w AS from_agency, upper(agency) AS to_agency
    FROM clean_versions
    WHERE upper(agency) NOT IN ('', 'UNKNOWN')
    WINDOW w AS (PARTITION BY unique_key ORDER BY fetched_at, refetch_id)
)
SELECT
    from_agency,
    to_agency,
    count(*) AS handoffs,
    count(DISTINCT unique_key) AS requests,
    avg(epoch(fetched_at - created_date)) / 3600 AS avg_age_hours
FROM steps
WHERE from_agency <> to_agency
GROUP BY ALL
