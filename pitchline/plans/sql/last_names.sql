WITH {{short_names}}
SELECT short_name, CASE WHEN strpos(short_name, ' ') > 0 THEN regexp_extract(short_name, '[^ ]*$') ELSE short_name END AS last_name
FROM names
