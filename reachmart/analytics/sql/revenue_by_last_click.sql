-- Distinct purchases, buyers and net revenue by the campaign clicked last in the week before.
-- A refund follows the latest purchase of its product by its user.
WITH amounts AS (
    SELECT user_id, amount, is_refund, CASE WHEN NOT is_refund THEN time ELSE (
        SELECT max(time) FROM ${sales}
        WHERE user_id = event.user_id AND product_id = event.product_id AND event.time BETWEEN time AND 4102444799
    ) END AS time
    FROM ${priced_events} AS event
), credited AS (
    SELECT *, (
        SELECT campaign_id FROM ${timed_user_rows}
        WHERE feed = 'card_clicks' AND campaign_id IS NOT NULL AND user_id = amounts.user_id
          AND amounts.time BETWEEN time AND least(time + 604800, 4102444799)
        ORDER BY time DESC, campaign_id
        LIMIT 1
    ) AS campaign_id
    FROM amounts
)
SELECT campaign_id, count(*) FILTER (NOT is_refund) AS purchases,
       count(DISTINCT user_id) FILTER (NOT is_refund) AS buyers, coalesce(sum(amount), 0) AS net_revenue
FROM credited
GROUP BY campaign_id
