-- The purchases as the raw layer holds them.
SELECT user_id, time, product_id, properties FROM purchase_events
