-- uses: silver_rows
SELECT
    grouping(council_district) = 1 AS all_districts,
    grouping(complaint_type) = 1 AS all_types,
    grouping(created_date_partition) = 1 AS all_days,
    council_district, complaint_type, created_date_partition,
    count(*) AS total_volume,
    count(*) FILTER (is_closed) AS closed_volume,
    count(*) FILTER (is_overdue) AS overdue_volume,
    count(resolution_time_hours) AS resolved_volume,
    avg(resolution_time_hours) AS avg_resolution_hours
FROM silver_rows
GROUP BY CUBE (council_district, complaint_type, created_date_partition)
HAVING count(*) > 0
