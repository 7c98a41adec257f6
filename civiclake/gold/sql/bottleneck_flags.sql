-- The open-to-closed ratios of the districts in `input_rows`.
WITH districts AS (
    SELECT
        council_district,
        count(*) FILTER (NOT is_closed) AS open_volume,
        count(*) FILTER (is_closed) AS closed_volume,
        sum(open_volume) OVER () / nullif(sum(closed_volume) OVER (), 0) AS pooled
    FROM input_rows
    WHERE council_district IS NOT NULL
    GROUP BY council_district
)
SELECT
    council_district, open_volume, closed_volume,
    CASE WHEN closed_volume = 0 THEN 'infinity'::DOUBLE
        ELSE round_even(open_volume / closed_volume * 10000, 0) / 10000
    END AS open_to_closed_ratio,
    round_even(pooled * 10000, 0) / 10000 AS citywide_ratio,
    (open_to_closed_ratio > pooled) IS TRUE AS exceeds_citywide
FROM districts
