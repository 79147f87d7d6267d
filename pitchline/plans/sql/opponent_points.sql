WITH {{result_rows}}, {{eligible_games}}
SELECT team_id, game_id, pts, plus_minus, CAST(trunc(pts - plus_minus) AS INTEGER) AS opponent_pts FROM eligible
