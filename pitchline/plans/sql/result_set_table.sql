WITH {{result_rows}}
SELECT capture_id, kind, row_pos, map(list(k ORDER BY i), list(v ORDER BY i)) AS fields
FROM (SELECT * FROM rs_vals QUALIFY row_number() OVER (PARTITION BY capture_id, row_pos, k ORDER BY i DESC) = 1)
GROUP BY capture_id, kind, row_pos
