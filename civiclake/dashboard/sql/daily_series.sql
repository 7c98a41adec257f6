-- uses: filter_sets, g4_temporal_trends
SELECT
    filter_id,
    (row_number() OVER (PARTITION BY filter_id ORDER BY created_date_partition))::INT AS position,
    created_date_partition, total_volume, closed_volume, closure_rate, avg_resolution_hours,
    day_of_week
FROM filter_sets JOIN g4_temporal_trends ON created_date_partition BETWEEN date_from AND date_to
