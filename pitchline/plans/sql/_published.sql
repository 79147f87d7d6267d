-- (shared) draws with a summary published one a day from 2025-03-01 00:00 UTC.
pubs AS (
  SELECT row_number() OVER (ORDER BY p.draw) AS k, s.* FROM picks p JOIN summary s ON s.game_id = p.game_id
), versions AS (
  SELECT CAST(k AS BIGINT) AS id, TIMESTAMPTZ '2025-03-01 00:00:00+00' + (k - 1) * INTERVAL 1 DAY AS valid_from,
         lead(TIMESTAMPTZ '2025-03-01 00:00:00+00' + (k - 1) * INTERVAL 1 DAY) OVER (ORDER BY k) AS valid_to,
         game_id, game_date, home_team, home_team_id, home_pts, away_team, away_team_id, away_pts
  FROM pubs
)
