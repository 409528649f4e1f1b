-- Impressions without a send, and clicks without an impression, at or before them.
WITH events AS (SELECT * FROM ${timed_user_rows} WHERE content_card_id IS NOT NULL)
SELECT feed, campaign_id, count(*) AS row_count, count(*) FILTER (is_orphan) AS orphan_rows
FROM (
    SELECT feed, campaign_id, NOT EXISTS (
        SELECT 1 FROM events AS cause
        WHERE cause.feed = CASE effect.feed WHEN 'card_clicks' THEN 'card_impressions' ELSE 'card_sends' END
          AND cause.user_id = effect.user_id AND cause.content_card_id = effect.content_card_id
          AND cause.time <= effect.time
    ) AS is_orphan
    FROM events AS effect
    WHERE feed <> 'card_sends'
)
GROUP BY feed, campaign_id
