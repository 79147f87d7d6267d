WITH usable AS (
  SELECT DISTINCT capture_id, game_id, captured_at, body FROM captures
  WHERE kind = 'shotmap' AND status = 200 AND game_id IS NOT NULL AND json_valid(body)
)
SELECT game_id, body AS payload, captured_at AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY captured_at DESC, capture_id DESC) AS rn FROM usable)
WHERE rn = 1
