-- uses: silver_rows
WITH resolved AS (
    SELECT *, avg(resolution_time_hours) OVER (PARTITION BY complaint_type) AS type_mean
    FROM silver_rows
    WHERE council_district IS NOT NULL AND resolution_time_hours IS NOT NULL
)
SELECT
    council_district,
    count(*) AS resolved_volume,
    avg(resolution_time_hours) AS avg_resolution_hours,
    avg(type_mean) AS expected_hours,
    avg_resolution_hours / nullif(expected_hours, 0) AS slowness
FROM resolved
GROUP BY council_district
