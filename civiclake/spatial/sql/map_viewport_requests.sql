-- uses: silver_rows
SELECT
    unique_key, created_date, created_date_partition, complaint_type, descriptor, status,
    council_district, latitude, longitude, resolution_time_hours
FROM silver_rows
WHERE created_date_partition BETWEEN '2026-05-01' AND '2026-05-14'
    AND latitude BETWEEN 36.4 AND 36.6
    AND longitude BETWEEN -42.6 AND -42.3
