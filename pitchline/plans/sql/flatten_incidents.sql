WITH {{current_incidents}}
SELECT CAST(game_id AS VARCHAR) || CAST(ordinal AS VARCHAR) AS id, game_id, ordinal, incident_type,
       TRY_CAST(inc ->> '$.time' AS INTEGER) AS time_mins, TRY_CAST(inc ->> '$.isHome' AS BOOLEAN) AS isHome,
       CASE incident_type
         WHEN 'card' THEN json_object('player_id', inc -> '$.player.id', 'player_name', inc -> '$.player.name',
              'type_card', inc -> '$.incidentClass', 'reason', inc -> '$.reason', 'rescinded', inc -> '$.rescinded')
         WHEN 'substitution' THEN json_object('player_id_in', inc -> '$.playerIn.id', 'player_name_in', inc -> '$.playerIn.name',
              'player_id_out', inc -> '$.playerOut.id', 'player_name_out', inc -> '$.playerOut.name', 'injury', inc -> '$.injury')
         WHEN 'injuryTime' THEN json_object('addedTime', inc -> '$.addedTime')
         WHEN 'goal' THEN json_object('player_id_goal', inc -> '$.player.id', 'player_name_goal', inc -> '$.player.name',
              'player_id_assist', inc -> '$.assist1.id', 'player_name_assist', inc -> '$.assist1.name',
              'home_score', inc -> '$.homeScore', 'away_score', inc -> '$.awayScore',
              'action_breakdown', inc -> '$.footballPassingNetworkAction')
         WHEN 'varDecision' THEN json_object('player_id_check', inc -> '$.player.id', 'player_name_check', inc -> '$.player.name',
              'type_check', inc -> '$.incidentClass', 'confirmed', inc -> '$.confirmed')
         ELSE '{}'::JSON END::VARCHAR AS incident_sub_info,
       captured_at AS updated_at
FROM typed
WHERE coalesce(incident_type, '') <> 'period'
