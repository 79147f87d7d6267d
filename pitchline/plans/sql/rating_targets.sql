WITH {{current_lineups}}
SELECT DISTINCT game_id, side, TRY_CAST(p ->> '$.player.id' AS BIGINT) AS player_id, TRY_CAST(team ->> '$.teamId' AS BIGINT) AS team_id
FROM entries
WHERE TRY_CAST(p ->> '$.player.id' AS BIGINT) IS NOT NULL AND TRY_CAST(p ->> '$.player.id' AS BIGINT) <> 0
