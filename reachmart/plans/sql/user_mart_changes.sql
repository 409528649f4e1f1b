-- The user mart, each row marked with what the loads since the last refresh did to it.
SELECT user_id,
       nullif(count(*) FILTER (feed = 'card_sends'), 0) AS number_sends,
       nullif(count(*) FILTER (feed = 'card_impressions'), 0) AS number_impressions,
       nullif(count(*) FILTER (feed = 'card_clicks'), 0) AS number_clicks,
       nullif(count(*) FILTER (feed = 'purchase_events'), 0) AS number_purchases,
       CASE count(*) FILTER (loaded_at >= TIMESTAMP '2025-03-23')
           WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
       END AS change
FROM ${feed_rows}
WHERE feed <> 'custom_events'
GROUP BY user_id, CASE WHEN user_id IS NULL THEN feed END
