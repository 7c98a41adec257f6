-- uses: bronze_validate
SELECT
    run_id,
    stored_pages AS pages_seen,
    unreadable_pages,
    stored_records AS records_seen,
    manifest_records AS expected_records,
    CASE sign(stored_records - manifest_records)
        WHEN -1 THEN 'waiting' WHEN 0 THEN 'complete' WHEN 1 THEN 'excess' ELSE 'no_manifest'
    END AS state
FROM bronze_validate
WHERE stored_pages > 0
