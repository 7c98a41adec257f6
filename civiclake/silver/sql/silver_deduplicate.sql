-- uses: cleaned_records of service_requests
SELECT * EXCLUDE (raw), count(*) OVER (PARTITION BY unique_key) AS copies
FROM cleaned_records
QUALIFY row_number() OVER (
    PARTITION BY unique_key
    ORDER BY
        resolution_action_updated_date DESC, created_date DESC, closed_date DESC, due_date DESC,
        raw.agency DESC, raw.agency_name DESC, raw.complaint_type DESC, raw.descriptor DESC,
        raw.status DESC, raw.borough DESC, council_district DESC, community_board DESC,
        raw.incident_zip DESC, latitude DESC, longitude DESC, raw.open_data_channel_type DESC
) = 1
