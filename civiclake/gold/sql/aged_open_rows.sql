-- uses: silver_rows
SELECT
    *,
    CASE
        WHEN created_date > as_of THEN 'nan'
        WHEN created_date > as_of - INTERVAL 2 DAY THEN '<1d'
        WHEN created_date > as_of - INTERVAL 8 DAY THEN '1-7d'
        WHEN created_date > as_of - INTERVAL 31 DAY THEN '7-30d'
        WHEN created_date > as_of - INTERVAL 91 DAY THEN '30-90d'
        ELSE '>90d'
    END AS age_bucket
FROM (SELECT *, TIMESTAMP '2026-07-13 08:00:00' AS as_of FROM silver_rows WHERE NOT is_closed)
