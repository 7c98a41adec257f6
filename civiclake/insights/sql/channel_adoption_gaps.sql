-- uses: g8_channel_mix_by_district
WITH grid AS (
    SELECT DISTINCT council_district, unnest(channels) AS open_data_channel_type
    FROM (
        SELECT council_district, list(DISTINCT open_data_channel_type) OVER () AS channels
        FROM g8_channel_mix_by_district
    )
)
SELECT
    council_district,
    open_data_channel_type,
    coalesce(volume, 0) AS volume,
    coalesce(volume, 0) / sum(volume) OVER (PARTITION BY council_district) AS district_share,
    sum(volume) OVER (PARTITION BY open_data_channel_type) / sum(volume) OVER () AS citywide_share,
    district_share / citywide_share AS adoption_ratio
FROM grid LEFT JOIN g8_channel_mix_by_district USING (council_district, open_data_channel_type)
