-- (shared) one row per game of the current round captures, with kickoff, status and goals.
{{current_rounds}}, numbered AS (
  SELECT capture_id, captured_at, unnest(json_extract(body, '$.events[*]')) AS e,
         generate_subscripts(json_extract(body, '$.events[*]'), 1) AS pos
  FROM cur
), listed AS (
  SELECT TRY_CAST(e ->> '$.id' AS BIGINT) AS game_id, TRY_CAST(e ->> '$.season.id' AS BIGINT) AS tournament_id,
         TRY_CAST(e ->> '$.roundInfo.round' AS INTEGER) AS round,
         TRY_CAST(e ->> '$.homeTeam.id' AS BIGINT) AS home_team_id, TRY_CAST(e ->> '$.awayTeam.id' AS BIGINT) AS away_team_id,
         e ->> '$.homeTeam.name' AS home_team, e ->> '$.awayTeam.name' AS away_team,
         TRY_CAST(e ->> '$.startTimestamp' AS BIGINT) AS kickoff, e ->> '$.status.type' AS status,
         CASE WHEN json_type(e, '$.homeScore.current') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(e ->> '$.homeScore.current' AS DOUBLE) END AS home_goals,
         CASE WHEN json_type(e, '$.awayScore.current') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(e ->> '$.awayScore.current' AS DOUBLE) END AS away_goals,
         captured_at, capture_id, pos
  FROM numbered
  WHERE coalesce(json_type(e, '$.homeTeam'), 'NULL') <> 'NULL' AND coalesce(json_type(e, '$.awayTeam'), 'NULL') <> 'NULL'
), first_listed AS (
  SELECT * FROM listed WHERE game_id IS NOT NULL AND kickoff IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, tournament_id, round ORDER BY pos, capture_id) = 1
), current_games AS (
  SELECT * FROM first_listed
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY captured_at DESC, tournament_id, round) = 1
)
