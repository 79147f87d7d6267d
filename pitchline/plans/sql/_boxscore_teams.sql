-- (shared) the two teams of each box score in order of first appearance.
per_team AS (
  SELECT game_id, team_id, min(row_pos) AS first_pos, arg_min(team_abbreviation, row_pos) AS abbr
  FROM box WHERE team_id IS NOT NULL GROUP BY game_id, team_id
), bteams AS (
  SELECT game_id, arg_min(team_id, first_pos) AS first_team_id, arg_min(abbr, first_pos) AS first_team,
         arg_max(team_id, first_pos) AS second_team_id, arg_max(abbr, first_pos) AS second_team
  FROM per_team GROUP BY game_id HAVING count(*) = 2
)
