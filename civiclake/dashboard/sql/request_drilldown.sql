-- uses: silver_rows, slices of silver_rows
SELECT
    filter_id,
    (row_number() OVER w)::INT AS position,
    unique_key, created_date, complaint_type, status, council_district,
    count(*) OVER (PARTITION BY filter_id) AS slice_volume
FROM slices
WINDOW w AS (
    PARTITION BY filter_id
    ORDER BY created_date DESC, unique_key, complaint_type, status, council_district NULLS LAST
)
QUALIFY position <= 100
