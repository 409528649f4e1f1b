-- Every row of the five raw tables, with null in the columns that its table lacks.
SELECT 'user_sends' AS raw_table, user_id, time, content_card_id, campaign_id FROM card_sends
UNION ALL BY NAME
SELECT 'user_impressions' AS raw_table, user_id, time, content_card_id, campaign_id FROM card_impressions
UNION ALL BY NAME
SELECT 'user_clicks' AS raw_table, user_id, time, content_card_id, campaign_id FROM card_clicks
UNION ALL BY NAME
SELECT 'user_purchases' AS raw_table, user_id, time, product_id, properties FROM purchase_events
UNION ALL BY NAME
SELECT 'user_behaviors' AS raw_table, user_id, time, properties, ad_id FROM custom_events
