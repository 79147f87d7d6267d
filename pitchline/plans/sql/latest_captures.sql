WITH usable AS (
  SELECT DISTINCT kind, url, capture_id, captured_at FROM captures
  WHERE status = 200 AND body IS NOT NULL AND length(body) > 0
    AND (kind IN ('squad_page', 'grid_page', 'event_page', 'token_page')
         OR (coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)))
)
SELECT kind, url, arg_max(capture_id, (captured_at, capture_id)) AS capture_id, max(captured_at) AS captured_at,
       CAST(count(DISTINCT capture_id) AS BIGINT) AS n_captures
FROM usable GROUP BY kind, url
