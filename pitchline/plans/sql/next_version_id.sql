WITH {{result_rows}}, {{eligible_games}}, {{boxscores}}, {{boxscore_teams}}, {{game_summary}}, {{sample_game}}, {{published}}
SELECT CAST(greatest(coalesce(max(id), 0), 0) + 1 AS BIGINT) AS next_id FROM versions
