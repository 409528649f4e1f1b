-- Every purchase with its buyer's latest campaign click in the week before.
WITH clicks AS (
    SELECT user_id, campaign_id, time FROM ${timed_user_rows} WHERE feed = 'card_clicks' AND campaign_id IS NOT NULL
)
SELECT event_id, bought.user_id, bought.time, clicks.campaign_id, clicks.time AS click_time
FROM (SELECT *, row_number() OVER () AS row_id FROM purchase_events) AS bought
LEFT JOIN clicks
  ON clicks.user_id = bought.user_id AND bought.time BETWEEN clicks.time AND least(clicks.time + 604800, 4102444799)
QUALIFY 1 = row_number() OVER (PARTITION BY row_id ORDER BY clicks.time DESC, clicks.campaign_id)
