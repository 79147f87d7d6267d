WITH {{current_rounds}}
SELECT DISTINCT TRY_CAST(e ->> '$.id' AS BIGINT) AS game_id, TRY_CAST(e ->> '$.startTimestamp' AS BIGINT) AS start_epoch,
       to_timestamp(TRY_CAST(e ->> '$.startTimestamp' AS BIGINT)) AS start_utc,
       timezone('America/New_York', to_timestamp(TRY_CAST(e ->> '$.startTimestamp' AS BIGINT))) AS start_timestamp_et
FROM items
WHERE TRY_CAST(e ->> '$.id' AS BIGINT) IS NOT NULL AND TRY_CAST(e ->> '$.startTimestamp' AS BIGINT) IS NOT NULL
