-- uses: silver_rows
SELECT
    created_date_partition,
    rebuilt,
    count(*) AS row_count,
    count(*) FILTER (
        if(rebuilt, NOT is_closed AND due_date < TIMESTAMP '2026-07-27 08:00:00', is_overdue)
    ) AS overdue_count
FROM (
    SELECT *, created_date_partition BETWEEN '2026-07-06' AND '2026-07-12' AS rebuilt
    FROM silver_rows
)
GROUP BY ALL
