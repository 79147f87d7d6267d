-- Games listed in the current usable round capture of each (season, round).
WITH usable AS (
  SELECT DISTINCT capture_id, season_id, round, captured_at, body FROM captures
  WHERE kind = 'round_events' AND status = 200 AND season_id IS NOT NULL AND round IS NOT NULL
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY season_id, round ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM usable) WHERE rn = 1
), items AS (
  SELECT capture_id, captured_at, unnest(json_extract(body, '$.events[*]')) AS e,
         generate_subscripts(json_extract(body, '$.events[*]'), 1) AS pos
  FROM cur
), rows_ AS (
  SELECT TRY_CAST(e ->> '$.id' AS BIGINT) AS game_id,
         TRY_CAST(e ->> '$.season.id' AS BIGINT) AS tournament_id,
         TRY_CAST(e ->> '$.roundInfo.round' AS INTEGER) AS round,
         e ->> '$.homeTeam.name' AS home_team,
         TRY_CAST(e ->> '$.homeTeam.id' AS BIGINT) AS home_team_id,
         e ->> '$.awayTeam.name' AS away_team,
         TRY_CAST(e ->> '$.awayTeam.id' AS BIGINT) AS away_team_id,
         timezone('America/New_York', to_timestamp(TRY_CAST(e ->> '$.startTimestamp' AS BIGINT))) AS start_timestamp_et,
         CASE WHEN coalesce(json_type(e, '$.homeScore'), 'NULL') = 'NULL' THEN NULL
              ELSE json_extract(e, '$.homeScore')::VARCHAR END AS home_team_statistics,
         CASE WHEN coalesce(json_type(e, '$.awayScore'), 'NULL') = 'NULL' THEN NULL
              ELSE json_extract(e, '$.awayScore')::VARCHAR END AS away_team_statistics,
         captured_at AS updated_at, pos, capture_id
  FROM items
  WHERE TRY_CAST(e ->> '$.id' AS BIGINT) IS NOT NULL
    AND TRY_CAST(e ->> '$.startTimestamp' AS BIGINT) IS NOT NULL
    AND coalesce(json_type(e, '$.homeTeam'), 'NULL') <> 'NULL'
    AND coalesce(json_type(e, '$.awayTeam'), 'NULL') <> 'NULL'
)
SELECT game_id, tournament_id, round, home_team, home_team_id, away_team, away_team_id, start_timestamp_et,
       home_team_statistics, away_team_statistics, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, tournament_id, round ORDER BY pos, capture_id) AS rn FROM rows_)
WHERE rn = 1
