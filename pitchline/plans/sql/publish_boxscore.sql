WITH {{result_rows}}, {{eligible_games}}, {{boxscores}}, {{boxscore_teams}}, {{game_summary}}, {{sample_game}}, {{published}}
SELECT v.id, TRY_CAST(CAST(v.id AS VARCHAR) || CAST(b.player_id AS VARCHAR) AS BIGINT) AS instance_player_id,
       b.game_id, b.team_id, b.player_id, b.player_name, b.start_position,
       regexp_replace(b.minutes, '\.[0-9]*:', ':', 'g') AS minutes,
       b.fg_made, b.fg_attempted, b.fg_percentage, b."3pt_made", b."3pt_attempted", b."3pt_percentage",
       b.ft_made, b.ft_attempted, b.ft_percentage, b.o_reb, b.d_reb, b.rebounds, b.assists, b.steals, b.blocks,
       b.turnovers, b.points, b.personal_fouls
FROM versions v JOIN box b ON b.game_id = v.game_id
