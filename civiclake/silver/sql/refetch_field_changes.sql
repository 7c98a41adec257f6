WITH cells AS (
    SELECT DISTINCT *
    FROM request_refetches
    UNPIVOT INCLUDE NULLS (
        new_value FOR field_name IN (COLUMNS(* EXCLUDE (refetch_id, fetched_at, unique_key)))
    )
    WHERE unique_key IS NOT NULL
)
SELECT refetch_id, field_name, unique_key, fetched_at, lag(new_value) OVER w AS old_value, new_value
FROM cells
WINDOW w AS (PARTITION BY unique_key, field_name ORDER BY fetched_at, refetch_id)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
