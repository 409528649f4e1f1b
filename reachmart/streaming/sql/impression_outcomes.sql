-- Every impression with the first click on its card in the hour after it.
WITH events AS (
    SELECT DISTINCT feed, event_id, user_id, content_card_id, time
    FROM ${timed_user_rows} WHERE content_card_id IS NOT NULL
)
SELECT event_id, user_id, content_card_id, time, (
    SELECT min(time) FROM events
    WHERE feed = 'card_clicks' AND user_id = shown.user_id AND content_card_id = shown.content_card_id
      AND time BETWEEN shown.time AND shown.time + 3600
) AS click_time
FROM events AS shown
WHERE feed = 'card_impressions'
