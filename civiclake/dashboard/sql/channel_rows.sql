-- uses: filter_sets, g8_channel_mix_by_district
SELECT
    filter_id,
    (row_number() OVER w)::INT AS position,
    council_district, primary_community_board, open_data_channel_type, volume
FROM filter_sets JOIN g8_channel_mix_by_district ON districts = [] OR council_district IN districts
WINDOW w AS (PARTITION BY filter_id ORDER BY council_district, volume DESC, open_data_channel_type)
