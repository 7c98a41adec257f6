-- uses: aged_open_rows
WITH observed (agency, duration, is_resolved) AS (
    SELECT agency, ceil(resolution_time_hours), true
    FROM silver_rows WHERE is_closed AND resolution_time_hours IS NOT NULL
    UNION ALL
    SELECT agency, ceil(epoch(as_of - created_date) / 3600), false
    FROM aged_open_rows WHERE created_date <= as_of
), steps AS (
    SELECT
        agency,
        duration,
        count(*) AS ended,
        count(*) FILTER (is_resolved) AS resolved,
        sum(ended) OVER (PARTITION BY agency ORDER BY duration DESC) AS lasting
    FROM observed
    GROUP BY agency, duration
)
SELECT
    agency,
    horizon AS horizon_hours,
    coalesce(product(1 - resolved / lasting) FILTER (duration <= horizon), 1) AS unresolved_share,
    sum(if(duration <= horizon, resolved, 0))::BIGINT AS resolved_volume,
    sum(if(duration > horizon, ended, 0))::BIGINT AS at_risk
FROM (SELECT *, unnest([1, 24, 168, 720]) AS horizon FROM steps)
GROUP BY ALL
