SELECT id, scraped_at, strftime(timezone('UTC', scraped_at), '%d_%m_%Y_%H_%M_%S') AS stamp,
       strftime(timezone('UTC', scraped_at), '%Y-%m-%dT%H:%M:%S') AS iso_utc
FROM odds_runs
