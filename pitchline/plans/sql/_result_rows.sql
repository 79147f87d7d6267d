-- (shared) cells of the first result set of usable basketball feed captures, one row per (row, header).
rs_caps AS (
  SELECT DISTINCT capture_id, kind, captured_at, url, body FROM captures
  WHERE kind IN ('game_finder', 'boxscore') AND status = 200 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), rs_rows AS (
  SELECT capture_id, kind, captured_at, url, json_extract_string(body, '$.resultSets[0].headers[*]') AS h,
         unnest(json_extract(body, '$.resultSets[0].rowSet[*]')) AS r,
         CAST(generate_subscripts(json_extract(body, '$.resultSets[0].rowSet[*]'), 1) AS INTEGER) AS row_pos
  FROM rs_caps WHERE json_type(body, '$.resultSets[0].headers') = 'ARRAY'
), rs_cells AS (
  SELECT capture_id, kind, captured_at, url, row_pos, r, unnest(h) AS k, CAST(generate_subscripts(h, 1) AS INTEGER) - 1 AS i
  FROM rs_rows
), rs_vals AS (
  SELECT *, r ->> ('$[' || i || ']') AS v FROM rs_cells WHERE i < json_array_length(r) AND k IS NOT NULL
)
