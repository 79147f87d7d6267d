-- (shared) the items of the current usable round capture of each (season, round).
usable AS (
  SELECT DISTINCT capture_id, season_id, round, captured_at, body FROM captures
  WHERE kind = 'round_events' AND status = 200 AND season_id IS NOT NULL AND round IS NOT NULL
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), cur AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY season_id, round ORDER BY captured_at DESC, capture_id DESC) = 1
), items AS (
  SELECT capture_id, captured_at, unnest(json_extract(body, '$.events[*]')) AS e FROM cur
)
