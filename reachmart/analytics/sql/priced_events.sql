-- Each purchase event once, with its amount and whether it is a refund.
WITH events AS (SELECT * FROM ${first_purchase_deliveries})
FROM (
    WITH purchase_events AS (FROM events)
    SELECT user_id, time, product_id, price::DOUBLE * (1 - discount::DOUBLE) AS amount,
           coalesce(price::DOUBLE < 0, false) AS is_refund
    FROM ${priced_purchases}
)
