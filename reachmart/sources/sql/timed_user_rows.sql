-- The feed rows that have a known user and a valid time.
SELECT * FROM ${feed_rows} WHERE user_id IS NOT NULL AND time BETWEEN 1 AND 4102444799
