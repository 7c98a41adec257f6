-- uses: rows_since_cutoff, district_summary of rows_since_cutoff
FROM district_summary
