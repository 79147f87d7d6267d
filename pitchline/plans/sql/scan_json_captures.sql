SELECT DISTINCT capture_id, kind, captured_at, season_id, round, game_id, team_id, player_id, json_keys(body) AS keys
FROM captures
WHERE kind IN ('round_events', 'lineups', 'team_players', 'incidents', 'shotmap', 'rating_breakdown', 'game_finder', 'boxscore')
  AND status = 200 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
