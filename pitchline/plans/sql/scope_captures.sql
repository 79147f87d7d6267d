WITH w AS (
  SELECT * FROM game_instances
  WHERE start_timestamp_et >= TIMESTAMP '2025-01-20 00:00:00' - INTERVAL 7 DAY
    AND start_timestamp_et < TIMESTAMP '2025-01-20 00:00:00'
), caps AS (
  SELECT DISTINCT kind, capture_id, season_id, round, game_id, captured_at FROM captures
  WHERE kind IN ('round_events', 'lineups', 'incidents') AND status = 200
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
)
SELECT * FROM caps c
WHERE (c.kind = 'round_events' AND EXISTS (SELECT 1 FROM w WHERE w.tournament_id = c.season_id AND w.round = c.round))
   OR (c.kind <> 'round_events' AND EXISTS (SELECT 1 FROM w WHERE w.game_id = c.game_id))
