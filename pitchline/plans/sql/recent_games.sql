SELECT DISTINCT tournament_id, round, game_id FROM game_instances
WHERE start_timestamp_et >= TIMESTAMP '2025-01-20 00:00:00' - INTERVAL 7 DAY
  AND start_timestamp_et < TIMESTAMP '2025-01-20 00:00:00'
