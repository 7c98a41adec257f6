-- uses: aged_open_rows
SELECT
    (row_number() OVER w)::INT AS position,
    unique_key, created_date, agency, complaint_type, status, council_district,
    date_sub('day', created_date, as_of)::INT AS age_days
FROM aged_open_rows
WHERE created_date <= as_of
WINDOW w AS (
    ORDER BY created_date, unique_key, agency, complaint_type, status, council_district NULLS LAST
)
QUALIFY position <= 100
