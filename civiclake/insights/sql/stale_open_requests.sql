-- uses: aged_open_rows
SELECT
    unique_key, agency, complaint_type, status, council_district, created_date,
    greatest(created_date, resolution_action_updated_date) AS last_activity,
    date_sub('day', last_activity, as_of)::INT AS idle_days,
    resolution_action_updated_date IS NULL AS never_updated
FROM aged_open_rows
WHERE idle_days >= 30
