-- uses: silver_rows
WITH judged AS (
    SELECT
        agency,
        closed_date < created_date AS closed_before_created,
        due_date < created_date AS due_before_created,
        resolution_action_updated_date < created_date AS updated_before_created,
        is_closed AND closed_date IS NULL AS closed_without_date,
        NOT is_closed AND closed_date IS NOT NULL AS open_with_closed_date,
        created_date > TIMESTAMP '2026-07-13 08:00:00' AS created_in_future,
        list_count([latitude, longitude]) = 1 AS half_coordinates
    FROM silver_rows
)
SELECT agency, rule_name, count(*) FILTER (is_broken) AS violations, count(*) AS total_volume
FROM judged UNPIVOT INCLUDE NULLS (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (agency))))
GROUP BY ALL
