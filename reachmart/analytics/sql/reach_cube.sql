-- Distinct viewers and clickers for all subsets of campaign, platform and country.
WITH touches AS (
    SELECT feed, user_id, campaign_id,
           coalesce(nullif(lower(trim(platform, ' ')), ''), 'unknown') AS platform,
           coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS country
    FROM ${feed_rows}
    WHERE feed IN ('card_impressions', 'card_clicks') AND campaign_id IS NOT NULL
)
SELECT campaign_id, platform, country,
       count(DISTINCT user_id) FILTER (feed = 'card_impressions') AS viewers,
       count(DISTINCT user_id) FILTER (feed = 'card_clicks') AS clickers
FROM touches
GROUP BY CUBE (campaign_id, platform, country)
HAVING count(*) > 0
