-- (shared) game summaries: box-score team order, points by team id.
fpick AS (
  SELECT * FROM eligible QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY team_id) = 1
), summary AS (
  SELECT f.season_id, f.game_id, f.game_date, f.matchup,
         b.first_team_id AS home_team_id, b.first_team AS home_team,
         CASE WHEN b.first_team_id = f.team_id THEN f.pts ELSE CAST(trunc(f.pts - f.plus_minus) AS INTEGER) END AS home_pts,
         b.second_team_id AS away_team_id, b.second_team AS away_team,
         CASE WHEN b.second_team_id = f.team_id THEN f.pts ELSE CAST(trunc(f.pts - f.plus_minus) AS INTEGER) END AS away_pts
  FROM fpick f JOIN bteams b ON b.game_id = f.game_id
)
