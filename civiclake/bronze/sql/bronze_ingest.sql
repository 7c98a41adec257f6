-- uses: feed_order
SELECT
    (row_index // 50000 + 1)::INT AS page,
    (row_index % 50000 + 1)::INT AS position,
    unique_key,
    created_at
FROM feed_order
