-- `input_rows` under all three filters of every filter set.
-- uses: filter_sets
SELECT filter_id, input_rows.*
FROM input_rows JOIN filter_sets
    ON (districts = [] OR council_district IN districts)
    AND (types = [] OR complaint_type IN types)
    AND created_date_partition BETWEEN date_from AND date_to
