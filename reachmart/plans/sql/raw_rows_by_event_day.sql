-- Rows per feed and event day, at the last refresh and now.
SELECT feed, event_date,
       count(*) FILTER (loaded_at IS NULL OR loaded_at < TIMESTAMP '2025-03-23') AS rows_before,
       count(*) AS rows_after
FROM ${feed_rows}
GROUP BY feed, event_date
