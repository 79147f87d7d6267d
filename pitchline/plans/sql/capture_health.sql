WITH per AS (
  SELECT kind, CAST(timezone('UTC', captured_at) AS DATE) AS day, capture_id, count(*) AS n,
         bool_or(status = 200 AND body IS NOT NULL) AS ok, bool_or(status IS NULL OR status <> 200) AS failed
  FROM captures GROUP BY ALL
)
SELECT kind, day, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_captures,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_ok, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS n_failed,
       CAST(sum(n) - count(*) AS BIGINT) AS n_redelivered
FROM per GROUP BY kind, day
