WITH {{result_rows}}, {{boxscores}}
SELECT DISTINCT b.team_id, t.full_name FROM box b LEFT JOIN hoops_teams t ON t.id = b.team_id WHERE b.team_id IS NOT NULL
