-- uses: silver_rows, slices of silver_rows
SELECT filter_id, created_day_of_week, created_hour, count(*) AS volume FROM slices GROUP BY ALL
