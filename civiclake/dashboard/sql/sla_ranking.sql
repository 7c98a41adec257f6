-- uses: g6_sla_compliance
SELECT
    (row_number() OVER (ORDER BY sla_compliance_pct DESC, agency, agency_name))::INT AS position, *
FROM g6_sla_compliance
