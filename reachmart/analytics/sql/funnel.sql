-- Users per campaign at each stage from send to purchase.
WITH events AS (SELECT feed, user_id, campaign_id, time FROM ${timed_user_rows}), sent AS (
    SELECT user_id, campaign_id, min(time) AS sent_at
    FROM events WHERE feed = 'card_sends' AND campaign_id IS NOT NULL GROUP BY ALL
), viewed AS (
    SELECT *, (
        SELECT min(time) FROM events
        WHERE feed = 'card_impressions' AND time >= sent_at
          AND user_id = sent.user_id AND campaign_id = sent.campaign_id
    ) AS viewed_at
    FROM sent
), clicked AS (
    SELECT *, (
        SELECT min(time) FROM events
        WHERE feed = 'card_clicks' AND time >= viewed_at
          AND user_id = viewed.user_id AND campaign_id = viewed.campaign_id
    ) AS clicked_at
    FROM viewed
), purchased AS (
    SELECT *, (
        SELECT min(time) FROM events
        WHERE feed = 'purchase_events' AND user_id = clicked.user_id AND time BETWEEN clicked_at AND clicked_at + 604800
    ) AS purchased_at
    FROM clicked
)
SELECT campaign_id, count(*) AS sent_users, count(viewed_at) AS viewed_users,
       count(clicked_at) AS clicked_users, count(purchased_at) AS purchased_users
FROM purchased
GROUP BY campaign_id
