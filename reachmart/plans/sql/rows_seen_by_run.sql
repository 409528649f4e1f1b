-- Each weekly run of the user mart with every row that it saw.
WITH counted AS (SELECT feed, user_id, device_id, loaded_at, next_run FROM ${feed_rows} WHERE feed <> 'custom_events')
SELECT run, feed, user_id, device_id
FROM (SELECT DISTINCT next_run AS run FROM counted WHERE next_run IS NOT NULL)
JOIN counted ON loaded_at IS NULL OR loaded_at < run
