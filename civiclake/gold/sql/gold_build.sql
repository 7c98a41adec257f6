-- uses: gold_totals
SELECT *, (SELECT count(*) FROM silver_rows) AS source_silver_record_count FROM gold_totals
