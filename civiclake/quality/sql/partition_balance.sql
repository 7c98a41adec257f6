-- uses: silver_rows
WITH sizes (partition_column, size) AS (
    SELECT 'created_date_partition', count(*) FROM silver_rows GROUP BY created_date_partition
    UNION ALL SELECT 'borough', count(*) FROM silver_rows GROUP BY borough
    UNION ALL SELECT 'complaint_type', count(*) FROM silver_rows GROUP BY complaint_type
)
SELECT
    partition_column,
    count(*) AS partition_count,
    min(size) AS min_rows,
    median(size) AS median_rows,
    max(size) AS max_rows,
    max(size) / (SELECT count(*) FROM silver_rows) AS largest_share
FROM sizes
GROUP BY partition_column
