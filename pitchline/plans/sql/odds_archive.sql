WITH k AS (
  SELECT id, 'snapshots/' || source || '_' || league || '_' || strftime(timezone('UTC', scraped_at), '%d_%m_%Y_%H_%M_%S') AS key,
         strftime(timezone('UTC', scraped_at), '%d_%m_%Y_%H_%M_%S') AS stamp, payload
  FROM odds_runs
)
SELECT key, arg_max(stamp, id) AS stamp, json_array(arg_max(stamp, id), arg_max(payload, id)::JSON)::VARCHAR AS body
FROM k GROUP BY key
