-- The campaign mart with linked users counted as one.
WITH relabelled AS (
    SELECT feed, campaign_id, cluster_id AS user_id FROM ${feed_rows} LEFT JOIN ${identity_clusters} USING (user_id)
)
SELECT * FROM (
    WITH card_impressions AS (FROM relabelled WHERE feed = 'card_impressions'),
         card_clicks AS (FROM relabelled WHERE feed = 'card_clicks')
    SELECT * FROM ${campaign_mart}
)
