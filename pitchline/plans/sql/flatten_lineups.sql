WITH {{current_lineups}},
sides_ok AS (
  SELECT DISTINCT game_id, side FROM entries WHERE json_exists(team, '$.formation')
), checked AS (
  SELECT e.*,
         NOT (json_exists(p, '$.teamId') AND json_exists(p, '$.player.name')
              AND json_exists(p, '$.position') AND json_exists(p, '$.substitute') AND json_exists(p, '$.jerseyNumber')
              AND json_exists(p, '$.player.country.name') AND json_exists(p, '$.statistics')) AS bad
  FROM entries e JOIN sides_ok s USING (game_id, side)
), first_bad AS (
  SELECT game_id, side, min(pos) FILTER (WHERE bad) AS fb FROM checked GROUP BY game_id, side
)
SELECT TRY_CAST(CAST(c.game_id AS VARCHAR) || (c.p ->> '$.player.id') AS BIGINT) AS id,
       c.game_id, TRY_CAST(c.p ->> '$.teamId' AS BIGINT) AS current_team_id, c.side,
       c.p ->> '$.player.name' AS player_name, TRY_CAST(c.p ->> '$.player.id' AS BIGINT) AS player_id,
       c.p ->> '$.position' AS position, TRY_CAST(c.p ->> '$.substitute' AS BOOLEAN) AS substitute,
       c.p ->> '$.jerseyNumber' AS player_number, c.p ->> '$.player.country.name' AS nationality,
       CASE WHEN coalesce(json_type(c.p, '$.statistics'), 'NULL') = 'NULL' THEN NULL
            ELSE json_extract(c.p, '$.statistics')::VARCHAR END AS game_stats,
       c.team ->> '$.formation' AS formation,
       json_extract(c.p, '$.player')::VARCHAR AS player_raw_data,
       c.captured_at AS updated_at
FROM checked c JOIN first_bad f USING (game_id, side)
WHERE (f.fb IS NULL OR c.pos < f.fb) AND TRY_CAST(c.p ->> '$.player.id' AS BIGINT) IS NOT NULL
