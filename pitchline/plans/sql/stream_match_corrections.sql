-- Final events table of the corrections stream: per game, the latest usable incidents capture taken
-- within seven days after the game's start, the start coming from the latest round capture listing it.
WITH rounds AS (
  SELECT DISTINCT capture_id, captured_at, body FROM captures
  WHERE kind = 'round_events' AND status = 200
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), listings AS (
  SELECT capture_id, captured_at, unnest(json_extract(body, '$.events[*]')) AS e FROM rounds
), starts AS (
  SELECT TRY_CAST(e ->> '$.id' AS BIGINT) AS game_id,
         arg_max(to_timestamp(TRY_CAST(e ->> '$.startTimestamp' AS BIGINT)), (captured_at, capture_id)) AS start_at
  FROM listings WHERE TRY_CAST(e ->> '$.id' AS BIGINT) IS NOT NULL GROUP BY 1
), usable AS (
  SELECT DISTINCT c.capture_id, c.game_id, c.captured_at, c.body FROM captures c JOIN starts s ON s.game_id = c.game_id
  WHERE c.kind = 'incidents' AND c.status = 200
    AND coalesce(json_type(CASE WHEN json_valid(c.body) THEN c.body END) = 'OBJECT', false)
    AND c.captured_at > s.start_at AND c.captured_at <= s.start_at + INTERVAL 7 DAY
), cur AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY captured_at DESC, capture_id DESC) = 1
), incs AS (
  SELECT game_id, captured_at, unnest(json_extract(body, '$.incidents[*]')) AS inc,
         CAST(generate_subscripts(json_extract(body, '$.incidents[*]'), 1) AS INTEGER) AS ordinal
  FROM cur
)
SELECT CAST(game_id AS VARCHAR) || CAST(ordinal AS VARCHAR) AS id, game_id, ordinal, inc ->> '$.incidentType' AS incident_type,
       TRY_CAST(inc ->> '$.time' AS INTEGER) AS time_mins, TRY_CAST(inc ->> '$.isHome' AS BOOLEAN) AS isHome,
       captured_at AS updated_at
FROM incs WHERE coalesce(inc ->> '$.incidentType', '') <> 'period'
