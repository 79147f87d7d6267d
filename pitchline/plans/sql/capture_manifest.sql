WITH needed AS (
  SELECT DISTINCT k.kind, CAST(NULL AS BIGINT) AS season_id, CAST(NULL AS INTEGER) AS round, g.game_id, CAST(NULL AS BIGINT) AS team_id
  FROM game_instances g, (VALUES ('lineups'), ('incidents'), ('shotmap')) k(kind)
  UNION
  SELECT DISTINCT 'round_events', tournament_id, round, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM game_instances
  UNION
  SELECT DISTINCT k.kind, NULL, NULL, NULL, t.team_id FROM teams t, (VALUES ('team_players'), ('squad_page')) k(kind)
), ok AS (
  SELECT * FROM captures WHERE status = 200 AND body IS NOT NULL AND length(body) > 0
)
SELECT n.* FROM needed n
WHERE NOT EXISTS (
  SELECT 1 FROM ok c WHERE c.kind = n.kind AND (
       (n.kind IN ('lineups', 'incidents', 'shotmap') AND c.game_id = n.game_id)
    OR (n.kind = 'round_events' AND c.season_id = n.season_id AND c.round = n.round)
    OR (n.kind IN ('team_players', 'squad_page') AND c.team_id = n.team_id)))
