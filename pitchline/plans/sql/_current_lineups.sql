-- (shared) the current usable lineups capture of each game, one row per side.
usable AS (
  SELECT DISTINCT capture_id, game_id, captured_at, body FROM captures
  WHERE kind = 'lineups' AND status = 200 AND game_id IS NOT NULL
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM usable) WHERE rn = 1
), sides AS (
  SELECT game_id, captured_at, 'home' AS side, json_extract(body, '$.home') AS team FROM cur
  UNION ALL
  SELECT game_id, captured_at, 'away' AS side, json_extract(body, '$.away') AS team FROM cur
), entries AS (
  SELECT game_id, captured_at, side, team, unnest(json_extract(team, '$.players[*]')) AS p,
         generate_subscripts(json_extract(team, '$.players[*]'), 1) AS pos
  FROM sides WHERE json_type(team) = 'OBJECT'
)
