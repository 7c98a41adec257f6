-- uses: filter_sets, g2_complaint_distribution
SELECT filter_id, (row_number() OVER w)::INT AS position, g2_complaint_distribution.*
FROM filter_sets JOIN g2_complaint_distribution ON types = [] OR complaint_type IN types
WINDOW w AS (PARTITION BY filter_id ORDER BY citywide_volume DESC, complaint_type)
QUALIFY position <= 15
