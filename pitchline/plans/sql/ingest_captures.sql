WITH d AS (SELECT DISTINCT capture_id, kind, status, body, season_id, round, game_id, team_id, player_id FROM captures)
SELECT capture_id, kind, status, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE
    WHEN kind IS NULL OR kind NOT IN ('round_events', 'lineups', 'team_players', 'incidents', 'shotmap', 'rating_breakdown',
                      'squad_page', 'grid_page', 'event_page', 'token_page', 'game_finder', 'boxscore') THEN 'unknown_kind'
    WHEN status IS NULL OR status <> 200 THEN 'http_error'
    WHEN body IS NULL OR trim(body, E' \t\n\r\x0B\x0C') = '' THEN 'no_body'
    WHEN kind NOT IN ('squad_page', 'grid_page', 'event_page', 'token_page')
         AND NOT (coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)) THEN 'bad_json'
    WHEN (kind = 'round_events' AND (season_id IS NULL OR round IS NULL))
      OR (kind IN ('lineups', 'incidents', 'shotmap') AND game_id IS NULL)
      OR (kind = 'rating_breakdown' AND (game_id IS NULL OR player_id IS NULL))
      OR (kind IN ('team_players', 'squad_page', 'game_finder') AND team_id IS NULL) THEN 'missing_key'
    END AS reason
  FROM d)
