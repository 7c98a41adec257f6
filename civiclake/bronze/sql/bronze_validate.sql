-- uses: stored_pages
WITH stored AS (
    SELECT
        run_id,
        list(file_name) AS names,
        count(*) - count(records) AS unreadable,
        sum(len(records))::BIGINT AS records
    FROM stored_pages
    GROUP BY ALL
)
SELECT
    run_id,
    total_records AS manifest_records,
    coalesce(records, 0) AS stored_records,
    total_pages AS manifest_pages,
    coalesce(len(names), 0) AS stored_pages,
    coalesce(unreadable, 0) AS unreadable_pages,
    len([n FOR n IN list_distinct(coalesce(page_files, [])) IF (n IN names) IS NOT TRUE])
        AS missing_pages,
    len([n FOR n IN coalesce(names, []) IF NOT list_contains(coalesce(page_files, []), n)])
        AS unlisted_pages,
    (unreadable_pages = 0 AND stored_records = total_records) IS TRUE AS passed
FROM (SELECT run_id FROM bronze_files UNION SELECT run_id FROM bronze_manifests)
LEFT JOIN bronze_manifests USING (run_id)
LEFT JOIN stored USING (run_id)
