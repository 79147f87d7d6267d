WITH {{current_incidents}},
g AS (
  SELECT DISTINCT game_id, tournament_id, round FROM game_instances
  WHERE start_timestamp_et >= TIMESTAMP '2025-01-20 00:00:00' - INTERVAL 7 DAY
    AND start_timestamp_et < TIMESTAMP '2025-01-20 00:00:00'
)
SELECT g.game_id, g.tournament_id, g.round, t.ordinal, t.incident_type,
       TRY_CAST(t.inc ->> '$.time' AS INTEGER) AS time_mins, TRY_CAST(t.inc ->> '$.isHome' AS BOOLEAN) AS isHome
FROM g JOIN typed t ON t.game_id = g.game_id
WHERE coalesce(t.incident_type, '') <> 'period'
