WITH {{current_incidents}},
games AS (SELECT game_id FROM cur)
SELECT g.game_id,
       CAST(count(t.ordinal) FILTER (WHERE coalesce(t.incident_type, '') <> 'period') AS BIGINT) AS n_incidents,
       CAST(count(t.ordinal) FILTER (WHERE t.incident_type = 'goal') AS BIGINT) AS n_goals,
       CAST(count(t.ordinal) FILTER (WHERE t.incident_type = 'card') AS BIGINT) AS n_cards,
       CAST(count(t.ordinal) FILTER (WHERE t.incident_type = 'card' AND t.inc ->> '$.incidentClass' IN ('red', 'yellowRed')) AS BIGINT) AS n_red_cards,
       CAST(count(t.ordinal) FILTER (WHERE t.incident_type = 'substitution') AS BIGINT) AS n_substitutions,
       CAST(count(t.ordinal) FILTER (WHERE t.incident_type = 'varDecision') AS BIGINT) AS n_var_decisions,
       max(TRY_CAST(t.inc ->> '$.time' AS INTEGER)) FILTER (WHERE coalesce(t.incident_type, '') <> 'period') AS last_minute
FROM games g LEFT JOIN typed t ON t.game_id = g.game_id
GROUP BY g.game_id
