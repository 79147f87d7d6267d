WITH {{current_incidents}}
SELECT game_id, ordinal, TRY_CAST(inc ->> '$.player.id' AS BIGINT) AS player_id, inc ->> '$.player.name' AS player_name,
       inc ->> '$.incidentClass' AS type_card, inc ->> '$.reason' AS reason, TRY_CAST(inc ->> '$.rescinded' AS BOOLEAN) AS rescinded
FROM typed WHERE incident_type = 'card'
