WITH {{current_incidents}}
SELECT game_id, ordinal, TRY_CAST(inc ->> '$.player.id' AS BIGINT) AS player_id_goal, inc ->> '$.player.name' AS player_name_goal,
       TRY_CAST(inc ->> '$.assist1.id' AS BIGINT) AS player_id_assist, inc ->> '$.assist1.name' AS player_name_assist,
       TRY_CAST(inc ->> '$.homeScore' AS INTEGER) AS home_score, TRY_CAST(inc ->> '$.awayScore' AS INTEGER) AS away_score,
       CASE WHEN coalesce(json_type(inc, '$.footballPassingNetworkAction'), 'NULL') = 'NULL' THEN NULL
            ELSE json_extract(inc, '$.footballPassingNetworkAction')::VARCHAR END AS action_breakdown
FROM typed WHERE incident_type = 'goal'
