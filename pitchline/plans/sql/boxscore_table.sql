WITH {{result_rows}}, {{boxscores}}
SELECT * EXCLUDE (row_pos) FROM box
