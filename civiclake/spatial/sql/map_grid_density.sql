-- uses: located_rows
WITH placed AS (
    SELECT
        *,
        floor(latitude * 2 ** zoom)::BIGINT AS cell_y,
        floor(longitude * 2 ** zoom)::BIGINT AS cell_x,
        count(*) OVER (PARTITION BY zoom, cell_y, cell_x, complaint_type) AS type_volume
    FROM (SELECT *, unnest([4, 7, 10]) AS zoom FROM located_rows)
)
SELECT
    zoom, cell_y, cell_x,
    count(*) AS total_volume,
    count(*) FILTER (NOT is_closed) AS open_volume,
    avg(latitude) AS avg_latitude,
    avg(longitude) AS avg_longitude,
    first(complaint_type ORDER BY type_volume DESC, complaint_type) AS top_complaint_type
FROM placed
GROUP BY ALL
