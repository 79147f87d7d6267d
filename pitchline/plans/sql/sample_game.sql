WITH {{result_rows}}, {{eligible_games}}, {{sample_game}}
SELECT CAST(p.draw AS INTEGER) AS draw, p.team_id, p.game_id, e.season_id, e.game_date, e.matchup, e.pts, e.plus_minus
FROM picks p JOIN eligible e ON e.team_id = p.team_id AND e.game_id = p.game_id
