-- uses: addressed_rows
WITH marked AS (
    SELECT *, created_date > lag(created_date) OVER w + INTERVAL 6 HOUR AS follows_pause
    FROM addressed_rows
    WINDOW w AS (PARTITION BY address, complaint_type ORDER BY created_date)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER w AS burst
    FROM marked
    WINDOW w AS (PARTITION BY address, complaint_type ORDER BY created_date)
)
SELECT
    address,
    complaint_type,
    min(created_date) AS first_created,
    max(created_date) AS last_created,
    count(*) AS report_count
FROM numbered
GROUP BY address, complaint_type, burst
HAVING report_count >= 3
