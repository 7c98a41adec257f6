-- uses: silver_rows
WITH used AS (
    SELECT field_name, label
    FROM silver_rows UNPIVOT (
        label FOR field_name IN (agency, borough, complaint_type, open_data_channel_type, status)
    )
), listed AS (
    SELECT field_name, allowed_value AS label
    FROM data_dictionary
    WHERE field_name IN ('agency', 'borough', 'complaint_type', 'open_data_channel_type', 'status')
        AND allowed_value IS NOT NULL
)
SELECT field_name, label, 'unlisted' AS finding, count(*) AS row_count
FROM used ANTI JOIN listed USING (field_name, label)
GROUP BY ALL
UNION ALL
SELECT *, 'unused', 0 FROM (FROM listed EXCEPT FROM used)
