WITH {{current_incidents}}
SELECT game_id, ordinal, TRY_CAST(inc ->> '$.time' AS INTEGER) AS time_mins, TRY_CAST(inc ->> '$.addedTime' AS INTEGER) AS added_time
FROM typed WHERE incident_type = 'injuryTime'
