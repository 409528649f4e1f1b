-- Load delays in seconds, per feed and event week.
WITH delays AS (
    SELECT feed, week_start, loaded_at, epoch(date_trunc('second', loaded_at))::BIGINT - time AS delay
    FROM ${feed_rows}
    WHERE loaded_at IS NOT NULL AND event_date IS NOT NULL
)
SELECT feed, week_start,
       count(*) AS row_count,
       count(*) FILTER (loaded_at >= week_start + 7) AS missed_refresh,
       count(*) FILTER (delay < 0) AS negative_delays,
       list(delay ORDER BY delay)[ceil(0.95 * count(*))::BIGINT] AS p95_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY feed, week_start
