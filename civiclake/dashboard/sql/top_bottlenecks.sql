-- uses: filter_sets, g5_bottleneck_analysis
SELECT
    filter_id,
    (row_number() OVER w)::INT AS position,
    council_district, primary_community_board, open_volume, closed_volume,
    open_to_closed_ratio, citywide_ratio, exceeds_citywide
FROM filter_sets JOIN g5_bottleneck_analysis ON districts = [] OR council_district IN districts
WINDOW w AS (PARTITION BY filter_id ORDER BY open_to_closed_ratio DESC, council_district)
QUALIFY position <= 20
