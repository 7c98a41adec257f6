-- uses: g3_agency_efficiency
SELECT
    (row_number() OVER (ORDER BY total_volume DESC, agency, agency_name))::INT AS position,
    agency, agency_name, total_volume, closed_volume, closure_rate,
    avg_resolution_hours, median_resolution_hours
FROM g3_agency_efficiency
QUALIFY position <= 15
