-- How often and how fast each custom event directly follows another.
WITH steps AS (
    SELECT lag(event_name) OVER path AS from_event, event_name AS to_event, time - lag(time) OVER path AS seconds
    FROM (SELECT DISTINCT event_id, user_id, time, event_name FROM ${timed_user_rows} WHERE event_name IS NOT NULL)
    WINDOW path AS (PARTITION BY user_id ORDER BY time, event_id, event_name)
)
SELECT from_event, to_event, count(*) AS transitions, avg(seconds) AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM steps
WHERE seconds <= 1800
GROUP BY from_event, to_event
