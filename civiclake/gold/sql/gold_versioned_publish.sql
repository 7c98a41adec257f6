-- uses: g1_district_performance, silver_upsert, district_summary of silver_upsert
SELECT 1 AS version, false AS is_current, * FROM g1_district_performance
UNION ALL
SELECT 2, true, * FROM district_summary
