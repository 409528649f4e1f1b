-- Table sizes with and without the users who deleted their accounts.
WITH remaining AS (
    SELECT * FROM ${feed_rows} AS candidate
    WHERE NOT EXISTS (
        SELECT 1 FROM custom_events WHERE event_name = 'account_deleted' AND user_id = candidate.user_id
    )
), afterwards AS (
    WITH card_sends AS (FROM remaining WHERE feed = 'card_sends'),
         card_impressions AS (FROM remaining WHERE feed = 'card_impressions'),
         card_clicks AS (FROM remaining WHERE feed = 'card_clicks'),
         purchase_events AS (FROM remaining WHERE feed = 'purchase_events'),
         custom_events AS (FROM remaining WHERE feed = 'custom_events')
    SELECT table_name, row_count AS rows_after FROM ${table_sizes}
)
SELECT table_name, row_count AS rows_before, rows_after FROM ${table_sizes} JOIN afterwards USING (table_name)
