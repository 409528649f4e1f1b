-- Each purchase split equally among the campaigns that its buyer met in the week before.
WITH touches AS (
    SELECT user_id, campaign_id, time FROM ${timed_user_rows}
    WHERE feed IN ('card_impressions', 'card_clicks') AND campaign_id IS NOT NULL
), claims AS (
    SELECT campaign_id, 1 / count(*) OVER (PARTITION BY row_id) AS share
    FROM (SELECT *, row_number() OVER () AS row_id FROM purchase_events) AS bought
    LEFT JOIN touches
      ON touches.user_id = bought.user_id
     AND bought.time BETWEEN touches.time AND least(touches.time + 604800, 4102444799)
    GROUP BY row_id, campaign_id
)
SELECT campaign_id, count(*) AS purchases, sum(share) AS credit FROM claims GROUP BY campaign_id
