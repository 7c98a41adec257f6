-- Every page file with its `records`, which are null if it is unreadable.
-- DuckDB would accept NaN, Infinity and trailing commas, so these are ruled out first.
WITH parsed AS (
    SELECT
        file_id, run_id, file_name,
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS syntax,
        if(regexp_matches(syntax, '(?i)nan|inf|,\s*[]}]'), NULL, try_cast(body AS JSON)) AS document
    FROM bronze_files
    WHERE starts_with(file_name, 'bronze_page_') AND ends_with(file_name, '.json')
)
SELECT
    file_id, run_id, file_name,
    CASE
        WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
        THEN json_extract(document, '$[*]')
    END AS records
FROM parsed
