-- (shared) draws 1..20 with seed 42: a team, then one of its eligible games, by smallest MD5.
draws AS (SELECT range AS draw FROM range(1, 21)),
team_pick AS (
  SELECT d.draw, arg_min(t.id, md5('42:' || d.draw || ':' || t.id)) AS team_id
  FROM draws d, hoops_teams t WHERE t.id IN (SELECT team_id FROM eligible) GROUP BY d.draw
), picks AS (
  SELECT p.draw, arg_min(e.game_id, md5('42:' || p.draw || ':' || e.game_id)) AS game_id, p.team_id
  FROM team_pick p JOIN eligible e ON e.team_id = p.team_id GROUP BY p.draw, p.team_id
)
