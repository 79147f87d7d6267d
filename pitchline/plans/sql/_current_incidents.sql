-- (shared) every incident of the current usable incidents capture of each game, numbered in feed order.
usable AS (
  SELECT DISTINCT capture_id, game_id, captured_at, body FROM captures
  WHERE kind = 'incidents' AND status = 200 AND game_id IS NOT NULL
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM usable) WHERE rn = 1
), incs AS (
  SELECT game_id, captured_at, unnest(json_extract(body, '$.incidents[*]')) AS inc,
         CAST(generate_subscripts(json_extract(body, '$.incidents[*]'), 1) AS INTEGER) AS ordinal
  FROM cur
), typed AS (
  SELECT *, inc ->> '$.incidentType' AS incident_type FROM incs
)
