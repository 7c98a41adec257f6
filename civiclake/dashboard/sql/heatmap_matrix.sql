-- uses: g7_hourly_heatmap
WITH cells AS (
    SELECT isodow(moment)::INT AS day_number, dayname(moment) AS day_of_week,
        strftime(moment, 'h%H') AS label, coalesce(volume, 0) AS volume
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS week (moment)
    LEFT JOIN g7_hourly_heatmap
        ON created_day_of_week = dayname(moment) AND created_hour = hour(moment)
)
FROM cells PIVOT (
    max(volume) FOR label IN (
        'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
        'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
    )
)
