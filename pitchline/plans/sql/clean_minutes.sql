WITH {{result_rows}}, {{boxscores}}
SELECT DISTINCT minutes, regexp_replace(minutes, '\.[0-9]*:', ':', 'g') AS cleaned FROM box WHERE minutes IS NOT NULL
