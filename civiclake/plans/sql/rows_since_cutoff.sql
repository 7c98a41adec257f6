-- uses: silver_rows
FROM silver_rows WHERE created_date >= TIMESTAMP '2026-04-01'
