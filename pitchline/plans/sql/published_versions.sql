WITH {{result_rows}}, {{eligible_games}}, {{boxscores}}, {{boxscore_teams}}, {{game_summary}}, {{sample_game}}, {{published}}
SELECT * FROM versions
