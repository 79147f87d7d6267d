WITH {{result_rows}}, {{eligible_games}}, {{boxscores}}, {{boxscore_teams}}, {{game_summary}}
SELECT * FROM summary
