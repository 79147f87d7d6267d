SELECT DISTINCT capture_id, kind, url, captured_at, run_id, source, team_id, CAST(length(body) AS BIGINT) AS n_chars
FROM captures
WHERE kind IN ('squad_page', 'grid_page', 'event_page', 'token_page') AND status = 200 AND length(body) > 0
