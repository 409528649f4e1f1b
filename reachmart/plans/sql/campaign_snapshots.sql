-- The campaign mart, recomputed for each weekly run from the rows that it saw.
WITH touches AS (
    SELECT * FROM ${feed_rows} WHERE feed IN ('card_impressions', 'card_clicks')
), scored AS (
    SELECT run_date, campaign_id,
           CASE WHEN bool_or(feed = 'card_clicks')
                THEN count(DISTINCT user_id) FILTER (feed = 'card_clicks') END AS num_clicks,
           CASE WHEN bool_or(feed = 'card_impressions')
                THEN count(DISTINCT user_id) FILTER (feed = 'card_impressions') END AS num_impressions,
           2 * num_clicks + num_impressions AS popularity
    FROM (SELECT DISTINCT next_run AS run_date FROM touches WHERE next_run IS NOT NULL)
    JOIN touches ON loaded_at IS NULL OR loaded_at < run_date
    WHERE campaign_id IS NOT NULL
    GROUP BY run_date, campaign_id
)
SELECT *, 1 + (popularity - min(popularity) OVER run)
          * (99::DOUBLE / nullif(max(popularity) OVER run - min(popularity) OVER run, 0)) AS scaled_popularity
FROM scored
WINDOW run AS (PARTITION BY run_date)
