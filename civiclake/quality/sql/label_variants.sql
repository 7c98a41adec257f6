-- uses: silver_rows
WITH spellings AS (
    SELECT
        column_name,
        spelling,
        regexp_replace(upper(spelling), '[\t-\r\x{85}\pZ]+', ' ', 'g') AS folded_label,
        count(*) AS row_count
    FROM silver_rows
    UNPIVOT (spelling FOR column_name IN (agency, agency_name, complaint_type, descriptor, status))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (label ORDER BY row_count DESC, spelling) AS commonest_spelling
FROM spellings
WINDOW label AS (PARTITION BY column_name, folded_label)
QUALIFY count(*) OVER label > 1
