-- uses: stored_pages
SELECT
    file_id, run_id, file_name,
    records IS NOT NULL AS readable,
    len(records) AS record_count,
    records[1] ->> 'created_date' AS first_created_date,
    records[-1] ->> 'created_date' AS last_created_date
FROM stored_pages
