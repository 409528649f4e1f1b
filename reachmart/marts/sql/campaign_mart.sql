-- Distinct clickers and viewers per campaign, weighted 2 to 1 and scaled from 1 to 100.
WITH clicked AS (
    SELECT campaign_id, count(DISTINCT user_id) AS num_clicks FROM card_clicks GROUP BY campaign_id
), shown AS (
    SELECT campaign_id, count(DISTINCT user_id) AS num_impressions FROM card_impressions GROUP BY campaign_id
), scored AS (
    SELECT campaign_id, num_clicks, num_impressions, 2 * num_clicks + num_impressions AS popularity
    FROM clicked FULL JOIN shown USING (campaign_id)
    WHERE campaign_id IS NOT NULL
)
SELECT *, 1 + (popularity - min(popularity) OVER ())
          * (99::DOUBLE / nullif(max(popularity) OVER () - min(popularity) OVER (), 0)) AS scaled_popularity
FROM scored
