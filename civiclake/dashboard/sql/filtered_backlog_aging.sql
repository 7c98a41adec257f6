-- uses: aged_open_rows, slices of aged_open_rows
SELECT filter_id, age_bucket, count(*) AS volume FROM slices GROUP BY ALL
