-- uses: parsed_records of service_requests
WITH failures (column_name, raw_value) AS (
    SELECT 'created_date', raw.created_date FROM parsed_records WHERE created_time IS NULL
    UNION ALL
    SELECT 'closed_date', raw.closed_date FROM parsed_records WHERE closed_time IS NULL
    UNION ALL
    SELECT 'due_date', raw.due_date FROM parsed_records WHERE due_time IS NULL
    UNION ALL
    SELECT 'resolution_action_updated_date', raw.resolution_action_updated_date
    FROM parsed_records WHERE resolution_action_updated_time IS NULL
    UNION ALL
    SELECT 'latitude', raw.latitude FROM parsed_records WHERE latitude_number IS NULL
    UNION ALL
    SELECT 'longitude', raw.longitude FROM parsed_records WHERE longitude_number IS NULL
    UNION ALL
    SELECT 'council_district', raw.council_district FROM parsed_records WHERE district IS NULL
)
SELECT *, count(*) AS row_count FROM failures WHERE raw_value IS NOT NULL GROUP BY ALL
