-- Rows per user in each of four feeds. Null users never join, so each feed keeps a row of its own for them.
SELECT user_id, number_sends, number_impressions, number_clicks, number_purchases
FROM (SELECT user_id, count(*) AS number_sends FROM card_sends GROUP BY user_id)
FULL JOIN (SELECT user_id, count(*) AS number_impressions FROM card_impressions GROUP BY user_id) USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS number_clicks FROM card_clicks GROUP BY user_id) USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS number_purchases FROM purchase_events GROUP BY user_id) USING (user_id)
