WITH r AS (
  SELECT request_id,
         coalesce(output = 'supabase', false) OR coalesce(supabase, false) AS to_log,
         bucket IS NOT NULL AND bucket <> '' AS to_archive,
         CASE WHEN folder_path IS NOT NULL AND folder_path <> '' THEN folder_path
              WHEN folder_type IS NOT NULL AND folder_type <> '' THEN folder_type ELSE '' END AS folder
  FROM odds_requests
)
SELECT request_id, to_log, to_archive, folder,
       CASE WHEN to_log AND to_archive THEN 'both' WHEN to_log THEN 'log' WHEN to_archive THEN 'archive' ELSE 'none' END AS status
FROM r
