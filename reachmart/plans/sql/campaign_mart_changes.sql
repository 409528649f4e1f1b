-- The campaign mart, each row marked with what the loads since the last refresh did to its reach.
WITH earlier AS (
    SELECT * FROM ${feed_rows} WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2025-03-23'
), published AS (
    WITH card_impressions AS (FROM earlier WHERE feed = 'card_impressions'),
         card_clicks AS (FROM earlier WHERE feed = 'card_clicks')
    SELECT * FROM ${campaign_mart}
)
SELECT merged.*,
       CASE WHEN published.campaign_id IS NULL THEN 'inserted'
            WHEN published.num_clicks IS DISTINCT FROM merged.num_clicks
              OR published.num_impressions IS DISTINCT FROM merged.num_impressions THEN 'updated'
            ELSE 'unchanged'
       END AS change
FROM ${campaign_mart} AS merged LEFT JOIN published ON published.campaign_id = merged.campaign_id
