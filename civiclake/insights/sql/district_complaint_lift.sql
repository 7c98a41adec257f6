-- uses: silver_rows
SELECT
    council_district,
    complaint_type,
    count(*) AS volume,
    volume / sum(volume) OVER (PARTITION BY council_district) AS district_share,
    sum(volume) OVER (PARTITION BY complaint_type) / sum(volume) OVER () AS citywide_share,
    district_share / citywide_share AS lift,
    (dense_rank() OVER (PARTITION BY council_district ORDER BY volume DESC))::INT AS rank
FROM silver_rows
WHERE council_district IS NOT NULL
GROUP BY council_district, complaint_type
