WITH {{current_incidents}}
SELECT game_id, ordinal, TRY_CAST(inc ->> '$.player.id' AS BIGINT) AS player_id_check, inc ->> '$.player.name' AS player_name_check,
       inc ->> '$.incidentClass' AS type_check, TRY_CAST(inc ->> '$.confirmed' AS BOOLEAN) AS confirmed
FROM typed WHERE incident_type = 'varDecision'
