WITH stats AS ({{flatten_lineups}}),
rows_ AS (SELECT DISTINCT id, game_id, player_id FROM stats)
SELECT r.id, r.game_id, r.player_id, CAST(count(*) OVER (PARTITION BY r.id) AS BIGINT) AS n_pairs FROM rows_ r
