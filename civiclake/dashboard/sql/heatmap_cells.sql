-- uses: g7_hourly_heatmap
SELECT (row_number() OVER (ORDER BY created_day_of_week, created_hour))::INT AS position, *
FROM g7_hourly_heatmap
