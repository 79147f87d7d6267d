WITH pages AS (
  SELECT DISTINCT capture_id, url, team_id FROM captures WHERE kind = 'squad_page' AND status = 200
), sl AS (
  SELECT capture_id, team_id AS request_team_id,
         CASE WHEN strpos(url, 'verein/') > 0 THEN regexp_extract(url, 'verein/([^/]*)', 1) END AS slug
  FROM pages
)
SELECT sl.capture_id, sl.slug, t.team_id, sl.request_team_id,
       coalesce(t.team_id = sl.request_team_id, false) AS matches
FROM sl LEFT JOIN teams t ON t.slug = sl.slug
