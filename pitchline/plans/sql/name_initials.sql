WITH {{short_names}}
SELECT short_name, nullif(substring(short_name, 1, 1), '') AS initial FROM names
