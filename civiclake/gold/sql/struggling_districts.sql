-- uses: g1_district_performance, g5_bottleneck_analysis, g8_channel_mix_by_district, g11_geo_density
SELECT
    speed.council_district,
    speed.primary_community_board,
    speed.total_volume,
    median_resolution_hours,
    open_to_closed_ratio,
    (
        SELECT top_complaint_type FROM g11_geo_density WHERE council_district = speed.council_district
    ) AS top_complaint_type,
    (
        SELECT coalesce(sum(volume), 0)
        FROM g8_channel_mix_by_district
        WHERE council_district = speed.council_district AND open_data_channel_type = 'ONLINE'
    ) / speed.total_volume AS channel_share
FROM g1_district_performance AS speed JOIN g5_bottleneck_analysis USING (council_district)
WHERE exceeds_citywide OR median_resolution_hours > 48
