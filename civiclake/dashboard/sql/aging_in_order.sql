-- uses: aged_open_rows
SELECT
    (row_number() OVER (ORDER BY age_bucket = 'nan', max(created_date) DESC))::INT AS position,
    age_bucket,
    count(*) AS volume
FROM aged_open_rows
GROUP BY age_bucket
