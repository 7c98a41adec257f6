-- uses: channel_rows
SELECT filter_id, council_district, open_data_channel_type,
    coalesce(board, '') AS primary_community_board,
    coalesce(volume, 0) AS volume
FROM (
    SELECT DISTINCT filter_id, council_district, primary_community_board AS board FROM channel_rows
)
JOIN (SELECT DISTINCT filter_id, open_data_channel_type FROM channel_rows) USING (filter_id)
LEFT JOIN channel_rows USING (filter_id, council_district, open_data_channel_type)
