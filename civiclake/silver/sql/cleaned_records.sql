-- The Silver rows of `input_rows`, each with its untouched record as `raw`.
-- uses: parsed_records
SELECT
    raw,
    raw.unique_key,
    created_time AS created_date,
    closed_time AS closed_date,
    due_time AS due_date,
    resolution_action_updated_time AS resolution_action_updated_date,
    coalesce(agency, 'Unknown') AS agency,
    coalesce(agency_name, 'Unknown') AS agency_name,
    coalesce(complaint_type, 'Unknown') AS complaint_type,
    coalesce(descriptor, 'Unknown') AS descriptor,
    coalesce(status, 'Unknown') AS status,
    CASE WHEN borough <> '' THEN upper(borough) ELSE 'UNSPECIFIED' END AS borough,
    district AS council_district,
    raw.community_board,
    nullif(incident_zip, '') AS incident_zip,
    latitude_number AS latitude,
    longitude_number AS longitude,
    upper(coalesce(open_data_channel_type, 'UNKNOWN')) AS open_data_channel_type,
    created_time::DATE AS created_date_partition,
    hour(created_time)::INT AS created_hour,
    dayname(created_time) AS created_day_of_week,
    isodow(created_time) >= 6 AS created_is_weekend,
    CASE WHEN closed_time >= created_time
        THEN (epoch_us(closed_time) - epoch_us(created_time)) / 1e6 / 3600
    END AS resolution_time_hours,
    (closed_time < created_time) IS TRUE AS is_data_quality_issue,
    CASE
        WHEN resolution_time_hours > 168 THEN '>7d'
        WHEN resolution_time_hours > 24 THEN '1-7d'
        WHEN resolution_time_hours > 1 THEN '1-24h'
        WHEN resolution_time_hours >= 0 THEN '<1h'
        ELSE 'unresolved'
    END AS resolution_time_bucket,
    (status = 'Closed') IS TRUE AS is_closed,
    (NOT is_closed AND due_time < TIMESTAMP '2026-07-13 08:00:00') IS TRUE AS is_overdue
FROM parsed_records
WHERE raw.unique_key IS NOT NULL AND created_time IS NOT NULL
