-- uses: parsed_records of service_requests
WITH places AS (
    SELECT
        CASE WHEN borough <> '' THEN upper(borough) ELSE 'UNSPECIFIED' END AS borough,
        latitude_number AS y,
        longitude_number AS x,
        raw.location.coordinates AS point,
        len(point) = 2 AND isfinite(point[1]) AND isfinite(point[2]) AS has_point,
        x IS NOT NULL AND y IS NOT NULL AS has_text
    FROM parsed_records
)
SELECT
    borough,
    CASE
        WHEN has_point IS NOT TRUE THEN if(has_text, 'text_only', 'neither')
        WHEN NOT has_text THEN 'point_only'
        WHEN abs(point[1] - x) <= 1e-5 AND abs(point[2] - y) <= 1e-5 THEN 'agree'
        WHEN abs(point[2] - x) <= 1e-5 AND abs(point[1] - y) <= 1e-5 THEN 'swapped'
        ELSE 'differ'
    END AS verdict,
    count(*) AS row_count
FROM places
GROUP BY ALL
