WITH {{grid_items}}, {{odds_history}},
ordered AS (
  SELECT *, lag(price_text) OVER w AS prev, row_number() OVER w AS rn
  FROM priced WHERE home IS NOT NULL AND away IS NOT NULL
  WINDOW w AS (PARTITION BY country, league, home, away, market, selection, line ORDER BY scraped_at, run_id, item_pos)
)
SELECT country, league, home, away, market, selection, line, CAST(count(*) AS BIGINT) AS n_runs,
       arg_min(price_text, (scraped_at, run_id, item_pos)) AS first_price,
       arg_max(price_text, (scraped_at, run_id, item_pos)) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       CAST(count(*) FILTER (WHERE rn > 1 AND price_text IS DISTINCT FROM prev) AS BIGINT) AS n_changes
FROM ordered GROUP BY country, league, home, away, market, selection, line
