-- uses: filter_sets, g11_geo_density
SELECT
    filter_id,
    (row_number() OVER w)::INT AS position,
    council_district, primary_community_board, avg_latitude, avg_longitude, total_volume,
    avg_resolution_hours, closure_rate, top_complaint_type
FROM filter_sets JOIN g11_geo_density ON districts = [] OR council_district IN districts
WINDOW w AS (PARTITION BY filter_id ORDER BY total_volume DESC, council_district)
