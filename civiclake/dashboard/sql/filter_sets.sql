-- The filter sets without ignored list entries, and with open bounds made explicit.
SELECT
    filter_id,
    [d FOR d IN coalesce(districts, []) IF d IS NOT NULL] AS districts,
    [t FOR t IN coalesce(complaint_types, []) IF regexp_matches(t, '[^\t-\r\x{85}\pZ]')] AS types,
    coalesce(date_from, DATE '-infinity') AS date_from,
    coalesce(date_to, DATE 'infinity') AS date_to
FROM dashboard_filters
