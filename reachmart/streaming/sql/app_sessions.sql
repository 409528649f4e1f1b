-- Each user's sessions of custom events, cut at pauses of more than half an hour.
WITH paused AS (
    SELECT user_id, time, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
    FROM ${timed_user_rows} WHERE feed = 'custom_events'
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY time) AS session FROM paused
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS event_rows
FROM numbered
GROUP BY user_id, session
