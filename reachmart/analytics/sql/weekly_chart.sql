-- Each week's ten most popular campaigns and their places the week before.
WITH scored AS (
    SELECT week_start, campaign_id,
           2 * count(DISTINCT user_id) FILTER (feed = 'card_clicks')
             + count(DISTINCT user_id) FILTER (feed = 'card_impressions') AS popularity
    FROM ${feed_rows}
    WHERE campaign_id IS NOT NULL AND week_start IS NOT NULL
    GROUP BY week_start, campaign_id
    HAVING bool_or(feed = 'card_clicks') AND bool_or(feed = 'card_impressions')
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY popularity DESC, campaign_id)::INTEGER AS place
    FROM scored
)
SELECT placed.*, earlier.place AS previous_place
FROM placed
LEFT JOIN placed AS earlier ON earlier.campaign_id = placed.campaign_id AND earlier.week_start = placed.week_start - 7
WHERE placed.place <= 10
