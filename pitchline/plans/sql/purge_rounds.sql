SELECT * FROM game_instances
WHERE NOT (tournament_id = (SELECT min(tournament_id) FROM game_instances) AND round IN (1, 2))
   OR round IS NULL
