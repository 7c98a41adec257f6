-- uses: filter_sets, g1_district_performance
SELECT
    filter_id,
    (row_number() OVER w)::INT AS position,
    council_district, primary_community_board, total_volume, closed_volume,
    avg_resolution_hours, median_resolution_hours
FROM filter_sets JOIN g1_district_performance ON districts = [] OR council_district IN districts
WINDOW w AS (PARTITION BY filter_id ORDER BY total_volume DESC, council_district)
QUALIFY position <= 20
