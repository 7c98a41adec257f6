SELECT
    column_name,
    raw_value,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM service_requests) AS share,
    (dense_rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC))::INT AS rank
FROM service_requests UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (
        agency, agency_name, complaint_type, descriptor, status, borough, community_board,
        incident_zip, open_data_channel_type
    )
)
GROUP BY column_name, raw_value
