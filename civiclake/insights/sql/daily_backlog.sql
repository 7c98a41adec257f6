-- uses: silver_rows
WITH stays AS (
    SELECT
        council_district,
        created_date_partition AS entered,
        CASE WHEN is_closed
            THEN if(resolution_time_hours IS NULL, created_date, closed_date)::DATE
        END AS departed,
        unnest(generate_series(DATE '2026-04-01', DATE '2026-07-12', INTERVAL 1 DAY))::DATE AS day
    FROM silver_rows
    WHERE council_district IS NOT NULL
)
SELECT
    council_district,
    day AS backlog_date,
    count(*) FILTER (entered = day) AS opened_volume,
    count(*) FILTER (departed = day) AS closed_volume,
    count(*) FILTER (entered <= day AND (departed IS NULL OR departed > day)) AS backlog
FROM stays
GROUP BY ALL
