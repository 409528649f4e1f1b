-- Each user's sessions over all activity, cut at pauses of more than half an hour.
WITH paused AS (
    SELECT feed, user_id, time, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
    FROM ${timed_user_rows} WHERE feed <> 'card_sends'
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY time) AS session FROM paused
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) FILTER (feed = 'card_impressions') AS impressions,
       count(*) FILTER (feed = 'card_clicks') AS clicks,
       count(*) FILTER (feed = 'purchase_events') AS purchases,
       count(*) FILTER (feed = 'custom_events') AS behaviors
FROM numbered
GROUP BY user_id, session
