-- (shared) game-finder rows from 2023-09-01 on, one per (team, game) from its latest capture.
finder AS (
  SELECT capture_id, captured_at, row_pos,
         TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'TEAM_ID') AS DOUBLE) AS BIGINT) AS team_id,
         max(v) FILTER (WHERE k = 'GAME_ID') AS game_id,
         max(v) FILTER (WHERE k = 'SEASON_ID') AS season_id,
         TRY_CAST(max(v) FILTER (WHERE k = 'GAME_DATE') AS DATE) AS game_date,
         max(v) FILTER (WHERE k = 'MATCHUP') AS matchup,
         TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'PTS') AS DOUBLE) AS INTEGER) AS pts,
         TRY_CAST(max(v) FILTER (WHERE k = 'PLUS_MINUS') AS DOUBLE) AS plus_minus
  FROM rs_vals WHERE kind = 'game_finder' GROUP BY capture_id, captured_at, row_pos
), eligible AS (
  SELECT team_id, game_id, season_id, game_date, matchup, pts, plus_minus FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, game_id ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM finder WHERE game_date >= DATE '2023-09-01') WHERE rn = 1
)
