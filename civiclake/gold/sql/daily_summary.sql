-- The daily trends table of `input_rows`.
SELECT
    created_date_partition,
    count(*) AS total_volume,
    count(*) FILTER (is_closed) AS closed_volume,
    round_even(avg(resolution_time_hours) * 100, 0) / 100 AS avg_resolution_hours,
    round_even(closed_volume / total_volume * 10000, 0) / 10000 AS closure_rate,
    dayname(created_date_partition) AS day_of_week
FROM input_rows
GROUP BY created_date_partition
