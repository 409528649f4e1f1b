-- Sends per campaign to users who had five or more in the week before.
WITH sends AS (
    SELECT DISTINCT event_id, user_id, time, campaign_id FROM ${timed_user_rows} WHERE feed = 'card_sends'
), checked AS (
    SELECT *, 5 <= (
        SELECT count(*) FROM sends WHERE user_id = send.user_id AND time BETWEEN send.time - 604800 AND send.time - 1
    ) AS breaches
    FROM sends AS send
)
SELECT campaign_id, count(*) AS sends, count(*) FILTER (breaches) AS breaching_sends,
       count(DISTINCT user_id) FILTER (breaches) AS affected_users
FROM checked
GROUP BY campaign_id
