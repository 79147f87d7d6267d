WITH s AS (
  SELECT tournament_id, round, game_id FROM game_instances
  WHERE start_timestamp_et >= TIMESTAMP '2025-01-20 00:00:00' - INTERVAL 7 DAY
    AND start_timestamp_et < TIMESTAMP '2025-01-20 00:00:00'
)
SELECT tournament_id,
       list_sort(list_distinct(list(round) FILTER (WHERE round IS NOT NULL))) AS rounds,
       list_sort(list_distinct(list(game_id) FILTER (WHERE game_id IS NOT NULL))) AS game_ids
FROM s GROUP BY tournament_id
