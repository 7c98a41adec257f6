-- uses: g1_district_performance, g2_complaint_distribution, g3_agency_efficiency
-- uses: g4_temporal_trends, g5_bottleneck_analysis, g6_sla_compliance, g7_hourly_heatmap
-- uses: g8_channel_mix_by_district, g9_hotspot_zips, g10_open_backlog_aging, g11_geo_density
WITH totals (table_name, row_count, column_count, volume) AS (
    FROM g1_district_performance SELECT 'g1_district_performance', count(*), 6, sum(total_volume)
    UNION ALL
    FROM g2_complaint_distribution
    SELECT 'g2_complaint_distribution', count(*), 4, sum(citywide_volume)
    UNION ALL
    FROM g3_agency_efficiency SELECT 'g3_agency_efficiency', count(*), 7, sum(total_volume)
    UNION ALL
    FROM g4_temporal_trends SELECT 'g4_temporal_trends', count(*), 6, sum(total_volume)
    UNION ALL
    FROM g5_bottleneck_analysis
    SELECT 'g5_bottleneck_analysis', count(*), 7, sum(open_volume + closed_volume)
    UNION ALL
    FROM g6_sla_compliance SELECT 'g6_sla_compliance', count(*), 5, sum(closed_with_sla)
    UNION ALL
    FROM g7_hourly_heatmap SELECT 'g7_hourly_heatmap', count(*), 3, sum(volume)
    UNION ALL
    FROM g8_channel_mix_by_district SELECT 'g8_channel_mix_by_district', count(*), 4, sum(volume)
    UNION ALL
    FROM g9_hotspot_zips SELECT 'g9_hotspot_zips', count(*), 4, sum(volume)
    UNION ALL
    FROM g10_open_backlog_aging SELECT 'g10_open_backlog_aging', count(*), 2, sum(volume)
    UNION ALL
    FROM g11_geo_density SELECT 'g11_geo_density', count(*), 9, sum(total_volume)
)
SELECT table_name, row_count, column_count, coalesce(volume, 0)::BIGINT AS volume_total FROM totals
