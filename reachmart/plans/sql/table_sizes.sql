-- The number of rows in each of the seven tables of a refresh.
SELECT 'user_sends' AS table_name, count(*) AS row_count FROM card_sends
UNION ALL SELECT 'user_impressions', count(*) FROM card_impressions
UNION ALL SELECT 'user_clicks', count(*) FROM card_clicks
UNION ALL SELECT 'user_purchases', count(*) FROM purchase_events
UNION ALL SELECT 'user_behaviors', count(*) FROM custom_events
UNION ALL SELECT 'agg_user_events', count(*) FROM ${user_mart}
UNION ALL SELECT 'campaign_popularity', count(*) FROM ${campaign_mart}
