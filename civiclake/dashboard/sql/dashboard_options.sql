-- uses: g2_complaint_distribution
SELECT
    coalesce(list_sort(list_distinct(list(council_district))), []) AS districts,
    (
        SELECT coalesce(list(complaint_type ORDER BY citywide_volume DESC, complaint_type)[:50], [])
        FROM g2_complaint_distribution
    ) AS complaint_types,
    min(created_date_partition) AS date_min,
    max(created_date_partition) AS date_max
FROM silver_rows
