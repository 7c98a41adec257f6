-- uses: silver_rows, district_boards of silver_rows
FROM district_boards
