-- uses: g4_temporal_trends
FROM g4_temporal_trends
