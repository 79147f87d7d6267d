-- (shared) player rows of the current box score of each feed address.
box_cur AS (
  SELECT capture_id FROM (
    SELECT DISTINCT capture_id, url, captured_at FROM rs_caps WHERE kind = 'boxscore' AND url IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) = 1
), box AS (
  SELECT row_pos,
    max(v) FILTER (WHERE k = 'GAME_ID') AS game_id,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'TEAM_ID') AS DOUBLE) AS BIGINT) AS team_id,
    max(v) FILTER (WHERE k = 'TEAM_ABBREVIATION') AS team_abbreviation,
    max(v) FILTER (WHERE k = 'TEAM_CITY') AS team_city,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'PLAYER_ID') AS DOUBLE) AS BIGINT) AS player_id,
    max(v) FILTER (WHERE k = 'PLAYER_NAME') AS player_name,
    max(v) FILTER (WHERE k = 'NICKNAME') AS nickname,
    max(v) FILTER (WHERE k = 'START_POSITION') AS start_position,
    max(v) FILTER (WHERE k = 'COMMENT') AS comment,
    max(v) FILTER (WHERE k = 'MIN') AS minutes,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'FGM') AS DOUBLE) AS INTEGER) AS fg_made,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'FGA') AS DOUBLE) AS INTEGER) AS fg_attempted,
    TRY_CAST(max(v) FILTER (WHERE k = 'FG_PCT') AS DOUBLE) AS fg_percentage,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'FG3M') AS DOUBLE) AS INTEGER) AS "3pt_made",
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'FG3A') AS DOUBLE) AS INTEGER) AS "3pt_attempted",
    TRY_CAST(max(v) FILTER (WHERE k = 'FG3_PCT') AS DOUBLE) AS "3pt_percentage",
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'FTM') AS DOUBLE) AS INTEGER) AS ft_made,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'FTA') AS DOUBLE) AS INTEGER) AS ft_attempted,
    TRY_CAST(max(v) FILTER (WHERE k = 'FT_PCT') AS DOUBLE) AS ft_percentage,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'OREB') AS DOUBLE) AS INTEGER) AS o_reb,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'DREB') AS DOUBLE) AS INTEGER) AS d_reb,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'REB') AS DOUBLE) AS INTEGER) AS rebounds,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'AST') AS DOUBLE) AS INTEGER) AS assists,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'STL') AS DOUBLE) AS INTEGER) AS steals,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'BLK') AS DOUBLE) AS INTEGER) AS blocks,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'TO') AS DOUBLE) AS INTEGER) AS turnovers,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'PTS') AS DOUBLE) AS INTEGER) AS points,
    TRY_CAST(TRY_CAST(max(v) FILTER (WHERE k = 'PF') AS DOUBLE) AS INTEGER) AS personal_fouls,
    TRY_CAST(max(v) FILTER (WHERE k = 'PLUS_MINUS') AS DOUBLE) AS plus_minus
  FROM rs_vals WHERE capture_id IN (SELECT capture_id FROM box_cur)
  GROUP BY capture_id, row_pos
)
