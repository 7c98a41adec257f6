-- uses: silver_rows, clean_versions
WITH newest AS (
    SELECT * EXCLUDE (refetch_id, fetched_at)
    FROM clean_versions
    WINDOW w AS (PARTITION BY unique_key ORDER BY fetched_at DESC, refetch_id DESC)
    QUALIFY row_number() OVER w = 1
)
SELECT *, 'kept' AS merge_action FROM silver_rows ANTI JOIN newest USING (unique_key)
UNION ALL
SELECT *, 'updated' FROM newest SEMI JOIN silver_rows USING (unique_key)
UNION ALL
SELECT *, 'inserted' FROM newest ANTI JOIN silver_rows USING (unique_key)
