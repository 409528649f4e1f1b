-- Volumes, click rate and growing reach per campaign and day.
WITH events AS (
    SELECT * FROM ${feed_rows} WHERE campaign_id IS NOT NULL AND event_date IS NOT NULL
), days AS (
    SELECT campaign_id, event_date,
           count(*) FILTER (feed = 'card_sends') AS sends,
           count(*) FILTER (feed = 'card_impressions') AS impressions,
           count(*) FILTER (feed = 'card_clicks') AS clicks
    FROM events GROUP BY ALL
), reached AS (
    SELECT *, (
        SELECT count(DISTINCT user_id) FROM events
        WHERE feed = 'card_impressions' AND campaign_id = days.campaign_id AND event_date <= days.event_date
    ) AS total_viewers
    FROM days
)
SELECT campaign_id, event_date, sends, impressions, clicks,
       clicks / nullif(impressions, 0) AS click_rate,
       total_viewers - lag(total_viewers, 1, 0) OVER (PARTITION BY campaign_id ORDER BY event_date) AS new_viewers,
       total_viewers
FROM reached
