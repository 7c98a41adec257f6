-- uses: filter_sets, g1_district_performance, g10_open_backlog_aging
SELECT
    filter_id,
    coalesce(sum(total_volume), 0)::BIGINT AS total_volume,
    coalesce(round_even(sum(closed_volume) / sum(total_volume) * 100 * 100, 0) / 100, 0)
        AS closure_rate,
    coalesce(round_even(avg(round(avg_resolution_hours * 100)), 0) / 100, 0)
        AS avg_resolution_hours,
    (
        SELECT coalesce(sum(volume), 0)::BIGINT
        FROM g10_open_backlog_aging
        WHERE age_bucket IN ('7-30d', '30-90d', '>90d')
    ) AS aged_open_volume
FROM filter_sets
LEFT JOIN g1_district_performance ON districts = [] OR council_district IN districts
GROUP BY filter_id
