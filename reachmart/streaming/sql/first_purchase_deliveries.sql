-- The first delivery of every purchase event.
SELECT event_id, user_id, time, product_id, properties
FROM purchase_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY loaded_at NULLS FIRST, user_id NULLS LAST, time NULLS LAST, product_id NULLS LAST, properties NULLS LAST
)
