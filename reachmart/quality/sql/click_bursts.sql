-- The fullest minute of every user who has ten clicks in one.
WITH clicks AS (
    SELECT DISTINCT event_id, user_id, time FROM ${timed_user_rows} WHERE feed = 'card_clicks'
), minutes AS (
    SELECT user_id, opening.time AS peak_start, count(*) AS peak_clicks
    FROM clicks AS opening JOIN clicks AS inside USING (user_id)
    WHERE inside.time BETWEEN opening.time AND opening.time + 59
    GROUP BY user_id, opening.time, opening.event_id
)
SELECT user_id, peak_clicks, peak_start, count(*) OVER (PARTITION BY user_id) AS total_clicks
FROM minutes
QUALIFY peak_clicks >= 10 AND 1 = row_number() OVER (PARTITION BY user_id ORDER BY peak_clicks DESC, peak_start)
