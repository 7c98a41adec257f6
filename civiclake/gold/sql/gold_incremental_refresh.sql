-- uses: silver_upsert, daily_summary of silver_upsert
SELECT
    *,
    created_date_partition IN (
        SELECT created_date_partition FROM silver_upsert WHERE merge_action <> 'kept'
        UNION
        SELECT created_date_partition FROM silver_rows SEMI JOIN clean_versions USING (unique_key)
    ) AS refreshed
FROM daily_summary
