-- Rows, distinct users and distinct devices of the send feed.
SELECT count(*) AS row_count,
       count(DISTINCT user_id) AS unique_user_count,
       count(DISTINCT device_id) AS unique_device_id
FROM card_sends
