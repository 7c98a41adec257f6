-- uses: parsed_records of service_requests
SELECT
    raw.unique_key, raw.created_date, raw.agency, raw.complaint_type, raw.status,
    CASE
        WHEN raw.unique_key IS NULL THEN 'missing_key'
        WHEN raw.created_date IS NULL THEN 'missing_created_date'
        ELSE 'unreadable_created_date'
    END AS reason
FROM parsed_records
WHERE raw.unique_key IS NULL OR created_time IS NULL
