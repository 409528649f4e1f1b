-- Sends, impressions and clicks per campaign and hour.
SELECT campaign_id, time // 3600 * 3600 AS hour_start,
       count(*) FILTER (feed = 'card_sends') AS sends,
       count(*) FILTER (feed = 'card_impressions') AS impressions,
       count(*) FILTER (feed = 'card_clicks') AS clicks
FROM ${feed_rows}
WHERE campaign_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
