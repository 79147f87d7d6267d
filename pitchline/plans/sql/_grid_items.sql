-- (shared) items of grid-book runs whose payload is a JSON array, numbered from 1.
runs AS (
  SELECT * FROM odds_runs WHERE source = 'gridbook' AND coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY', false)
), items AS (
  SELECT id AS run_id, scraped_at, country, league, unnest(json_extract(payload, '$[*]')) AS item,
         CAST(generate_subscripts(json_extract(payload, '$[*]'), 1) AS INTEGER) AS item_pos
  FROM runs
), objs AS (
  SELECT *, item ->> '$.teams[0]' AS home, item ->> '$.teams[1]' AS away FROM items WHERE json_type(item) = 'OBJECT'
)
