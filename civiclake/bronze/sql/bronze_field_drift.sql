-- uses: page_records
WITH runs AS (
    SELECT run_id, count(DISTINCT file_id) AS run_pages FROM page_records GROUP BY ALL
), expected AS (
    SELECT DISTINCT run_id, field_name, true AS is_expected
    FROM page_records
    UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (COLUMNS(* EXCLUDE (file_id, run_id, file_name, field_names)))
    )
), seen AS (
    SELECT run_id, field_name, count(DISTINCT file_id) AS pages, count(*) AS records
    FROM (SELECT run_id, file_id, unnest(field_names) AS field_name FROM page_records)
    GROUP BY ALL
)
SELECT
    run_id, field_name, run_pages,
    coalesce(pages, 0) AS pages_with_field,
    coalesce(records, 0) AS records_with_field,
    CASE
        WHEN is_expected IS NULL THEN 'extra'
        WHEN pages IS NULL THEN 'missing'
        WHEN pages < run_pages THEN 'partial'
        ELSE 'complete'
    END AS state
FROM expected FULL JOIN seen USING (run_id, field_name) JOIN runs USING (run_id)
