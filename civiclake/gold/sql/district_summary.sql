-- The district performance table of `input_rows`.
-- uses: district_boards
SELECT
    council_district,
    count(*) AS total_volume,
    count(*) FILTER (is_closed) AS closed_volume,
    round_even(avg(resolution_time_hours) * 100, 0) / 100 AS avg_resolution_hours,
    round_even(median(resolution_time_hours) * 100, 0) / 100 AS median_resolution_hours,
    primary_community_board
FROM input_rows JOIN district_boards USING (council_district)
GROUP BY ALL
