-- The purchase events that aren't refunds and have a known buyer and a valid time.
SELECT * FROM ${priced_events} WHERE NOT is_refund AND user_id IS NOT NULL AND time BETWEEN 1 AND 4102444799
