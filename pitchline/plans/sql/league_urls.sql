WITH s AS (
  SELECT request_id,
         replace(trim(lower(sport), E' \t\n\r\x0B\x0C'), ' ', '-') AS sp,
         replace(trim(lower(country), E' \t\n\r\x0B\x0C'), ' ', '-') AS co,
         replace(trim(lower(league), E' \t\n\r\x0B\x0C'), ' ', '-') AS le
  FROM odds_requests
)
SELECT request_id,
       CASE WHEN sp = 'soccer' THEN 'football' ELSE sp END || '/' || co || '/' || le AS grid_path,
       sp || '/' || co || '-' || le AS token_path
FROM s
