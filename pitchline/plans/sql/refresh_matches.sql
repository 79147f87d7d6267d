-- Row counts after the incremental refresh at 2025-01-20 00:00 New York time with a 7-day look-back.
WITH before AS (
  SELECT * FROM captures WHERE captured_at < timezone('America/New_York', TIMESTAMP '2025-01-20 00:00:00')
), scope AS (
  SELECT DISTINCT tournament_id, round, game_id FROM game_instances
  WHERE start_timestamp_et >= TIMESTAMP '2025-01-20 00:00:00' - INTERVAL 7 DAY
    AND start_timestamp_et < TIMESTAMP '2025-01-20 00:00:00'
), captured AS (
  SELECT DISTINCT season_id AS tournament_id, round FROM before
  WHERE kind = 'round_events' AND status = 200 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), scope_rounds AS (SELECT DISTINCT tournament_id, round FROM scope JOIN captured USING (tournament_id, round)),
fresh AS ({{flatten_games|before}}),
stats AS ({{flatten_lineups|before}}),
events AS ({{flatten_incidents|before}})
SELECT 'game_instances' AS table_name, CAST(
  (SELECT count(*) FROM game_instances g WHERE NOT EXISTS (
     SELECT 1 FROM scope_rounds r WHERE r.tournament_id = g.tournament_id AND r.round = g.round))
  + (SELECT count(*) FROM fresh f WHERE EXISTS (
     SELECT 1 FROM scope_rounds r WHERE r.tournament_id = f.tournament_id AND r.round = f.round)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'player_statistics', CAST(count(*) AS BIGINT) FROM stats WHERE game_id IN (SELECT game_id FROM scope)
UNION ALL
SELECT 'game_events', CAST(count(*) AS BIGINT) FROM events WHERE game_id IN (SELECT game_id FROM scope)
