-- Recency, frequency and spend of each buyer, graded from 1 to 5.
WITH buyers AS (
    SELECT user_id, max(time) AS last_purchase, count(*) AS purchases,
           coalesce(sum(round(100 * price::DECIMAL(22, 8) * (1 - discount::DECIMAL(10, 8)))), 0)::BIGINT AS spend_cents
    FROM ${priced_purchases}
    WHERE user_id IS NOT NULL AND time BETWEEN 1 AND 4102444799
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
