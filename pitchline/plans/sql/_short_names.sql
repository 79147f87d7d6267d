-- (shared) distinct short names of the players in the current squad list of each team.
usable AS (
  SELECT DISTINCT capture_id, team_id, captured_at, body FROM captures
  WHERE kind = 'team_players' AND status = 200 AND team_id IS NOT NULL
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), cur AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY captured_at DESC, capture_id DESC) = 1
), entries AS (
  SELECT unnest(json_extract(body, '$.players[*]')) AS p FROM cur
), names AS (
  SELECT DISTINCT p ->> '$.player.shortName' AS short_name FROM entries
  WHERE json_type(p, '$.player') = 'OBJECT' AND p ->> '$.player.shortName' IS NOT NULL
)
