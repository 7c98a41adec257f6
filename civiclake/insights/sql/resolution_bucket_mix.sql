-- uses: silver_rows
SELECT
    complaint_type,
    bucket AS resolution_time_bucket,
    count(*) FILTER (resolution_time_bucket = bucket) AS volume,
    volume / count(*) AS share
FROM (SELECT *, unnest(['<1h', '1-24h', '1-7d', '>7d', 'unresolved']) AS bucket FROM silver_rows)
GROUP BY complaint_type, bucket
