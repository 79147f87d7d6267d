-- (shared) one row per price of the grid-book run log.
hist AS (
  SELECT run_id, scraped_at, country, league, item_pos, home, away, '1X2' AS market,
         ['1', 'X', '2'][i] AS selection, CAST(NULL AS VARCHAR) AS line, item ->> ('$."1X2"[' || (i - 1) || ']') AS price_text
  FROM objs, range(1, 4) t(i)
  WHERE json_type(item, '$."1X2"') = 'ARRAY' AND i <= json_array_length(item, '$."1X2"')
  UNION ALL
  SELECT run_id, scraped_at, country, league, item_pos, home, away, 'Over/Under', s.sel,
         item ->> '$."Over/Under".line', item ->> ('$."Over/Under".' || s.sel)
  FROM objs, (VALUES ('over'), ('under')) s(sel)
  WHERE json_type(item, '$."Over/Under"') = 'OBJECT'
  UNION ALL
  SELECT run_id, scraped_at, country, league, item_pos, home, away, 'Over/Under', 'single', NULL,
         item ->> '$."Over/Under"[0]'
  FROM objs
  WHERE json_type(item, '$."Over/Under"') = 'ARRAY' AND json_array_length(item, '$."Over/Under"') = 1
), priced AS (
  SELECT *, CASE WHEN strpos(price_text, '.') > 0 THEN TRY_CAST(price_text AS DECIMAL(10, 3))
                 ELSE TRY_CAST(replace(price_text, ',', '.') AS DECIMAL(10, 3)) END AS price
  FROM hist
)
