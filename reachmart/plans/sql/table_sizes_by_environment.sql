-- Table sizes when production is a refresh behind the local environment.
WITH earlier AS (
    SELECT * FROM ${feed_rows} WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2025-03-23'
)
SELECT 'local' AS environment, * FROM ${table_sizes}
UNION ALL (
    WITH card_sends AS (FROM earlier WHERE feed = 'card_sends'),
         card_impressions AS (FROM earlier WHERE feed = 'card_impressions'),
         card_clicks AS (FROM earlier WHERE feed = 'card_clicks'),
         purchase_events AS (FROM earlier WHERE feed = 'purchase_events'),
         custom_events AS (FROM earlier WHERE feed = 'custom_events')
    SELECT 'production', * FROM ${table_sizes}
)
