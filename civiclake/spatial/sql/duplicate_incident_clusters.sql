-- uses: located_rows
WITH RECURSIVE reports AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM located_rows
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM reports AS a JOIN reports AS b USING (complaint_type)
    WHERE abs(a.latitude - b.latitude) <= 1 / 2048
        AND abs(a.longitude - b.longitude) <= 1 / 2048
        AND abs(epoch_us(a.created_date) - epoch_us(b.created_date)) <= 10800000000
), reached AS (
    SELECT id, id AS origin FROM reports
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT
    complaint_type,
    min(unique_key) AS first_key,
    min(created_date) AS first_created,
    max(created_date) AS last_created,
    count(DISTINCT unique_key) AS request_count,
    count(*) AS report_count,
    count(*) FILTER (NOT is_closed) AS open_count
FROM reports JOIN (SELECT id, min(origin) AS incident FROM reached GROUP BY id) USING (id)
GROUP BY complaint_type, incident
HAVING request_count > 1
