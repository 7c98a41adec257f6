-- uses: silver_rows
WITH days AS (
    SELECT agency, created_date_partition AS day, count(*) AS volume FROM silver_rows GROUP BY ALL
)
SELECT
    days.agency,
    days.day AS created_date_partition,
    days.volume,
    coalesce(sum(earlier.volume), 0) / 28 AS baseline,
    days.volume / nullif(baseline, 0) AS peak_ratio
FROM days LEFT JOIN days AS earlier
    ON earlier.agency = days.agency AND days.day - earlier.day BETWEEN 1 AND 28
WHERE days.day >= (SELECT min(day) FROM days) + 28 AND days.volume >= 5
GROUP BY days.agency, days.day, days.volume
HAVING days.volume >= 2 * baseline
