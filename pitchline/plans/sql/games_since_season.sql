WITH {{result_rows}}, {{eligible_games}}
SELECT * FROM eligible
