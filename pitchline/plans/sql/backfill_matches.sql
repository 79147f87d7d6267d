-- Row counts of the match tables rebuilt for every captured round.
WITH rounds AS (
  SELECT DISTINCT season_id AS tournament_id, round FROM captures
  WHERE kind = 'round_events' AND status = 200 AND season_id IS NOT NULL AND round IS NOT NULL
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), fresh AS ({{flatten_games}}),
games AS (SELECT DISTINCT game_id FROM fresh),
stats AS ({{flatten_lineups}}),
events AS ({{flatten_incidents}})
SELECT 'game_instances' AS table_name, CAST(
  (SELECT count(*) FROM game_instances g WHERE NOT EXISTS (
     SELECT 1 FROM rounds r WHERE r.tournament_id = g.tournament_id AND r.round = g.round))
  + (SELECT count(*) FROM fresh) AS BIGINT) AS n_rows
UNION ALL
SELECT 'player_statistics', CAST(count(*) AS BIGINT) FROM stats WHERE game_id IN (SELECT game_id FROM games)
UNION ALL
SELECT 'game_events', CAST(count(*) AS BIGINT) FROM events WHERE game_id IN (SELECT game_id FROM games)
