-- Users who saw a campaign three times or more, never clicked it and haven't bought since first seeing it.
WITH events AS (SELECT * FROM ${timed_user_rows}), viewers AS (
    SELECT campaign_id, user_id, count(DISTINCT event_id) AS impressions,
           min(time) AS first_seen, max(time) AS last_seen
    FROM events WHERE feed = 'card_impressions' AND campaign_id IS NOT NULL GROUP BY ALL
)
SELECT campaign_id, user_id, impressions, last_seen
FROM viewers
WHERE impressions >= 3
  AND NOT EXISTS (SELECT 1 FROM card_clicks WHERE user_id = viewers.user_id AND campaign_id = viewers.campaign_id)
  AND NOT EXISTS (
      SELECT 1 FROM events WHERE feed = 'purchase_events' AND user_id = viewers.user_id AND time >= first_seen
  )
