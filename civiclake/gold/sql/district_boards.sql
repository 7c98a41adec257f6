-- The commonest board of each district in `input_rows`.
SELECT
    council_district,
    first(community_board ORDER BY volume DESC, community_board) AS primary_community_board
FROM (
    SELECT council_district, community_board, count(community_board) AS volume
    FROM input_rows
    WHERE council_district IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
