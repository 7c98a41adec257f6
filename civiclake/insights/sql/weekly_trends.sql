-- uses: silver_rows
WITH weeks AS (
    SELECT
        date_trunc('week', created_date)::DATE AS week_start,
        count(*) AS total_volume,
        count(*) FILTER (is_closed) AS closed_volume,
        round_even(avg(resolution_time_hours) * 100, 0) / 100 AS avg_resolution_hours,
        round_even(closed_volume / total_volume * 10000, 0) / 10000 AS closure_rate
    FROM silver_rows
    GROUP BY week_start
)
SELECT
    weeks.*,
    coalesce(earlier.total_volume, 0) AS previous_volume,
    (weeks.total_volume - earlier.total_volume) / earlier.total_volume AS volume_growth
FROM weeks LEFT JOIN weeks AS earlier ON earlier.week_start = weeks.week_start - 7
