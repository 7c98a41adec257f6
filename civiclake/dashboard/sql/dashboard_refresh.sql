-- uses: kpi_summary, top_districts, top_complaints, daily_series, top_bottlenecks, channel_rows
-- uses: hotspot_rows, district_map_rows, top_agencies, sla_ranking, heatmap_cells, aging_in_order
WITH citywide AS (
    FROM top_agencies SELECT 'top_agencies', position, agency || '|' || agency_name, total_volume
    UNION ALL
    FROM sla_ranking SELECT 'sla_ranking', position, agency || '|' || agency_name, closed_with_sla
    UNION ALL
    FROM heatmap_cells
    SELECT 'heatmap_cells', position, created_day_of_week || '|' || created_hour, volume
    UNION ALL
    FROM aging_in_order SELECT 'aging_in_order', position, age_bucket, volume
)
FROM kpi_summary
SELECT filter_id, 'kpi_summary' AS panel, 1 AS position, '' AS label, total_volume AS volume
UNION ALL
FROM top_districts
SELECT filter_id, 'top_districts', position, council_district::TEXT, total_volume
UNION ALL
FROM top_complaints SELECT filter_id, 'top_complaints', position, complaint_type, citywide_volume
UNION ALL
FROM daily_series
SELECT filter_id, 'daily_series', position, created_date_partition::TEXT, total_volume
UNION ALL
FROM top_bottlenecks
SELECT filter_id, 'top_bottlenecks', position, council_district::TEXT, open_volume
UNION ALL
FROM channel_rows
SELECT
    filter_id, 'channel_rows', position, council_district || '|' || open_data_channel_type, volume
UNION ALL
FROM hotspot_rows
SELECT filter_id, 'hotspot_rows', position, complaint_type || '|' || incident_zip, volume
UNION ALL
FROM district_map_rows
SELECT filter_id, 'district_map_rows', position, council_district::TEXT, total_volume
UNION ALL
FROM citywide SELECT unnest((SELECT list(filter_id) FROM filter_sets)), *
