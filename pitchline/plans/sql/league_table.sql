WITH {{current_games}}, finished AS (
  SELECT * FROM current_games WHERE status = 'finished' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
), sides AS (
  SELECT tournament_id AS season_id, game_id, kickoff, home_team_id AS team_id, home_team AS name, home_goals AS f, away_goals AS a FROM finished
  UNION ALL
  SELECT tournament_id, game_id, kickoff, away_team_id, away_team, away_goals, home_goals FROM finished
), totals AS (
  SELECT season_id, team_id, last(name ORDER BY kickoff, game_id) AS team, count(*) AS played,
         count(*) FILTER (WHERE f > a) AS won, count(*) FILTER (WHERE f = a) AS drawn, count(*) FILTER (WHERE f < a) AS lost,
         CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(a) AS BIGINT) AS goals_against
  FROM sides WHERE team_id IS NOT NULL GROUP BY season_id, team_id
), points AS (SELECT *, 3 * won + drawn AS points FROM totals)
SELECT season_id, team_id, team,
       1 + (SELECT count(*) FROM points o WHERE o.season_id = p.season_id AND
            (o.points, o.goals_for - o.goals_against, o.goals_for) > (p.points, p.goals_for - p.goals_against, p.goals_for)) AS rank,
       played, won, drawn, lost, goals_for, goals_against, points
FROM points p
