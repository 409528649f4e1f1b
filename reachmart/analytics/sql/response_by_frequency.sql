-- The share of viewers who clicked, by campaign and number of impressions.
WITH viewers AS (
    SELECT campaign_id, user_id, count(DISTINCT event_id) AS frequency
    FROM card_impressions WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT campaign_id, frequency, count(*) AS viewers, count(clicked) AS clickers, count(clicked) / count(*) AS click_share
FROM viewers
LEFT JOIN (SELECT DISTINCT campaign_id, user_id, true AS clicked FROM card_clicks) USING (campaign_id, user_id)
GROUP BY campaign_id, frequency
