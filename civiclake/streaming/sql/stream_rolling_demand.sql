-- uses: silver_rows
SELECT
    agency,
    date_trunc('hour', created_date) - to_hours(hours_back) AS window_start,
    window_start + INTERVAL 3 HOUR AS window_end,
    count(*) AS volume,
    count(*) FILTER (NOT is_closed) AS open_volume
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM silver_rows)
GROUP BY agency, window_start
