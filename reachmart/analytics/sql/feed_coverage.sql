-- Known users by the combination of feeds that they appear in.
WITH users AS (
    SELECT bool_or(feed = 'card_sends') AS was_sent, bool_or(feed = 'card_impressions') AS has_viewed,
           bool_or(feed = 'card_clicks') AS has_clicked, bool_or(feed = 'purchase_events') AS has_purchased,
           count(*) AS events
    FROM ${feed_rows}
    WHERE user_id IS NOT NULL AND feed <> 'custom_events'
    GROUP BY user_id
)
SELECT was_sent, has_viewed, has_clicked, has_purchased, count(*) AS user_count,
       count(*) / (SELECT count(*) FROM users) AS user_share, sum(events)::BIGINT AS event_rows
FROM users
GROUP BY was_sent, has_viewed, has_clicked, has_purchased
