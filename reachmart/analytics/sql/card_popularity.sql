-- The popularity of each card, scaled within its campaign.
WITH clicked AS (
    SELECT campaign_id, content_card_id, count(DISTINCT user_id) AS num_clicks FROM card_clicks GROUP BY ALL
), shown AS (
    SELECT campaign_id, content_card_id, count(DISTINCT user_id) AS num_impressions FROM card_impressions GROUP BY ALL
), scored AS (
    SELECT campaign_id, content_card_id, num_clicks, num_impressions, 2 * num_clicks + num_impressions AS popularity
    FROM clicked FULL JOIN shown USING (campaign_id, content_card_id)
    WHERE campaign_id IS NOT NULL AND content_card_id IS NOT NULL
)
SELECT *, 1 + (popularity - min(popularity) OVER cards)
          * (99::DOUBLE / nullif(max(popularity) OVER cards - min(popularity) OVER cards, 0)) AS scaled_popularity
FROM scored
WINDOW cards AS (PARTITION BY campaign_id)
