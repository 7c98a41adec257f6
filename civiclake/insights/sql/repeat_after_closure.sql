-- uses: addressed_rows
WITH closures AS (
    SELECT complaint_type, EXISTS (
        FROM addressed_rows AS later
        WHERE later.address = closure.address
            AND later.complaint_type = closure.complaint_type
            AND later.created_date > closure.closed_date
            AND later.created_date <= closure.closed_date + INTERVAL 168 HOUR
    ) AS returned
    FROM addressed_rows AS closure
    WHERE is_closed AND resolution_time_hours IS NOT NULL
)
SELECT
    complaint_type,
    count(*) AS closures,
    count(*) FILTER (returned) AS came_back,
    came_back / count(*) AS repeat_rate
FROM closures
GROUP BY complaint_type
