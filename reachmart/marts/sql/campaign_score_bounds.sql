-- How many campaigns can be scored, and whether their scores span a range.
WITH clicked AS (
    SELECT campaign_id, count(DISTINCT user_id) AS clickers FROM card_clicks GROUP BY campaign_id
), shown AS (
    SELECT campaign_id, count(DISTINCT user_id) AS viewers FROM card_impressions GROUP BY campaign_id
)
SELECT count(clickers + viewers) AS scored_campaigns,
       count(*) - count(viewers) AS click_only,
       count(*) - count(clickers) AS impression_only,
       min(2 * clickers + viewers) AS min_popularity,
       max(2 * clickers + viewers) AS max_popularity,
       count(DISTINCT 2 * clickers + viewers) > 1 AS scalable
FROM clicked FULL JOIN shown USING (campaign_id)
WHERE campaign_id IS NOT NULL
