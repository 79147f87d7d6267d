SELECT name, min(id) AS season_id, CAST(count(DISTINCT id) AS BIGINT) AS n_ids FROM tournaments GROUP BY name
