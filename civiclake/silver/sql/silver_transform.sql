-- uses: silver_rows
FROM silver_rows
