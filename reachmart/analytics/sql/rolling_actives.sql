-- Distinct users in the 1, 7 and 28 days that end with each active day.
WITH active AS (SELECT DISTINCT user_id, event_date AS day FROM ${timed_user_rows} WHERE feed <> 'card_sends')
SELECT event_date,
       count(DISTINCT user_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
