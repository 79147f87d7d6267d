WITH {{result_rows}}, {{boxscores}}, {{boxscore_teams}}
SELECT * FROM bteams
