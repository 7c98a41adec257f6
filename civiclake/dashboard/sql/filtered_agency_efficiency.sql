-- uses: silver_rows, slices of silver_rows
SELECT
    filter_id, agency, agency_name,
    count(*) AS total_volume,
    count(*) FILTER (is_closed) AS closed_volume,
    round_even(avg(resolution_time_hours) * 100, 0) / 100 AS avg_resolution_hours,
    round_even(median(resolution_time_hours) * 100, 0) / 100 AS median_resolution_hours,
    round_even(closed_volume / total_volume * 10000, 0) / 10000 AS closure_rate
FROM slices
GROUP BY filter_id, agency, agency_name
