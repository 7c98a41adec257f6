-- uses: silver_rows
SELECT
    (SELECT count(*) FROM service_requests) AS source_bronze_record_count,
    count(*) AS output_record_count,
    26 AS output_column_count,
    'created_date_partition' AS partition_column,
    count(DISTINCT created_date_partition) AS partition_count,
    (SELECT count(*) FROM service_requests) - count(*) AS rows_dropped_null_critical_fields,
    count(*) FILTER (is_data_quality_issue) AS rows_flagged_data_quality_issue,
    count(*) FILTER (is_closed) AS rows_closed,
    count(*) FILTER (is_overdue) AS rows_overdue_open
FROM silver_rows
