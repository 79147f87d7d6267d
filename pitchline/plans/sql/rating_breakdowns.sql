WITH {{current_lineups}},
targets AS (
  SELECT DISTINCT game_id, side, TRY_CAST(p ->> '$.player.id' AS BIGINT) AS player_id, TRY_CAST(team ->> '$.teamId' AS BIGINT) AS team_id
  FROM entries
  WHERE TRY_CAST(p ->> '$.player.id' AS BIGINT) IS NOT NULL AND TRY_CAST(p ->> '$.player.id' AS BIGINT) <> 0
), ratings AS (
  SELECT * FROM (
    SELECT DISTINCT capture_id, game_id, player_id, captured_at, body FROM captures
    WHERE kind = 'rating_breakdown' AND status = 200 AND game_id IS NOT NULL AND player_id IS NOT NULL
      AND json_valid(body))
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT t.game_id, t.player_id, t.team_id, t.side, r.body AS payload, r.captured_at AS updated_at
FROM targets t JOIN ratings r ON r.game_id = t.game_id AND r.player_id = t.player_id
