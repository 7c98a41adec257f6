-- uses: silver_rows, slices of silver_rows
SELECT
    filter_id, agency, agency_name,
    count(*) AS closed_with_sla,
    count(*) FILTER (closed_date <= due_date) AS within_sla_count,
    round_even(within_sla_count / closed_with_sla * 100 * 100, 0) / 100 AS sla_compliance_pct
FROM slices
WHERE is_closed AND due_date IS NOT NULL AND closed_date IS NOT NULL
GROUP BY filter_id, agency, agency_name
