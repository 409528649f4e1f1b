-- Each day's checkouts by how soon their user went on to buy.
WITH events AS (SELECT * FROM ${timed_user_rows}), checkouts AS (
    SELECT event_date, (
        SELECT min(time) FROM ${sales}
        WHERE user_id = checkout.user_id AND time BETWEEN checkout.time AND checkout.time + 604800
    ) - time AS wait,
    time + 604800 > (
        SELECT floor(epoch(max(loaded_at))) FROM ${feed_rows} WHERE feed IN ('purchase_events', 'custom_events')
    ) AS is_open
    FROM (
        SELECT DISTINCT event_id, user_id, time, event_date FROM events WHERE event_name = 'checkout_started'
    ) AS checkout
)
SELECT event_date, count(*) AS checkouts, count(*) FILTER (wait <= 3600) AS completed,
       count(*) FILTER (wait > 3600) AS recovered, count(*) FILTER (wait IS NULL AND is_open IS NOT true) AS abandoned,
       count(*) FILTER (wait IS NULL AND is_open) AS pending
FROM checkouts
GROUP BY event_date
