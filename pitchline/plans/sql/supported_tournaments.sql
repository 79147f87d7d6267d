SELECT id, name FROM tournaments WHERE lower(name) LIKE '%super league%'
