-- The three card feeds as the raw layer holds them.
SELECT raw_table, user_id, time, content_card_id, campaign_id
FROM ${raw_layer}
WHERE raw_table IN ('user_sends', 'user_impressions', 'user_clicks')
