-- uses: aged_open_rows
SELECT
    agency,
    agency_name,
    count(*) AS open_volume,
    count(due_date) AS open_with_due,
    count(*) FILTER (is_overdue) AS overdue_volume,
    avg(epoch(as_of - due_date) / 3600) FILTER (is_overdue) AS avg_overdue_hours,
    max(epoch(as_of - due_date) / 3600) FILTER (is_overdue) AS max_overdue_hours
FROM aged_open_rows
GROUP BY ALL
