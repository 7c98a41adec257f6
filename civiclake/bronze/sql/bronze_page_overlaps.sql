-- uses: page_records
SELECT
    run_id,
    unique_key,
    count(DISTINCT file_id) AS page_count,
    count(*) AS record_count,
    min(file_name) AS first_file,
    max(file_name) AS last_file
FROM page_records
WHERE unique_key IS NOT NULL
GROUP BY ALL
HAVING page_count > 1
