-- uses: located_rows
WITH RECURSIVE hot AS (
    SELECT
        complaint_type,
        floor(latitude * 128)::BIGINT AS y,
        floor(longitude * 128)::BIGINT AS x,
        count(*) AS volume
    FROM located_rows
    GROUP BY complaint_type, y, x
    QUALIFY volume > avg(volume) OVER (PARTITION BY complaint_type)
), reached AS (
    SELECT complaint_type, y, x, volume, [y, x] AS origin FROM hot
    UNION
    SELECT hot.*, origin
    FROM reached JOIN hot USING (complaint_type)
    WHERE abs(hot.y - reached.y) <= 1 AND abs(hot.x - reached.x) <= 1 AND origin < [hot.y, hot.x]
)
SELECT
    complaint_type,
    anchor[1] AS anchor_y,
    anchor[2] AS anchor_x,
    count(*) AS cell_count,
    sum(volume)::BIGINT AS volume,
    max(volume) AS peak_volume
FROM (SELECT complaint_type, y, x, volume, min(origin) AS anchor FROM reached GROUP BY ALL)
GROUP BY complaint_type, anchor
