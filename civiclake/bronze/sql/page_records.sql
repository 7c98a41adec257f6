-- uses: stored_pages
SELECT
    file_id,
    run_id,
    file_name,
    list_distinct(json_keys(record)) AS field_names,
    unnest(json_transform(record, '{
        "unique_key": "TEXT", "created_date": "TEXT", "closed_date": "TEXT", "due_date": "TEXT",
        "resolution_action_updated_date": "TEXT", "agency": "TEXT", "agency_name": "TEXT",
        "complaint_type": "TEXT", "descriptor": "TEXT", "status": "TEXT", "borough": "TEXT",
        "council_district": "TEXT", "community_board": "TEXT", "incident_zip": "TEXT",
        "latitude": "TEXT", "longitude": "TEXT", "open_data_channel_type": "TEXT"
    }'))
FROM (SELECT file_id, run_id, file_name, unnest(records) AS record FROM stored_pages)
