-- uses: filter_sets, g9_hotspot_zips
SELECT filter_id, (row_number() OVER w)::INT AS position, g9_hotspot_zips.*
FROM filter_sets JOIN g9_hotspot_zips ON types = [] OR complaint_type IN types
WINDOW w AS (PARTITION BY filter_id ORDER BY complaint_type, rank, incident_zip)
QUALIFY position <= 50
