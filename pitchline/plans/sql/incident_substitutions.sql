WITH {{current_incidents}}
SELECT game_id, ordinal, TRY_CAST(inc ->> '$.playerIn.id' AS BIGINT) AS player_id_in, inc ->> '$.playerIn.name' AS player_name_in,
       TRY_CAST(inc ->> '$.playerOut.id' AS BIGINT) AS player_id_out, inc ->> '$.playerOut.name' AS player_name_out,
       TRY_CAST(inc ->> '$.injury' AS BOOLEAN) AS injury
FROM typed WHERE incident_type = 'substitution'
