-- Rows, buyers, revenue and refunds per product.
SELECT product_id, count(*) AS purchase_rows, count(amount) AS priced_rows, count(DISTINCT user_id) AS buyers,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS revenue,
       coalesce(sum(-amount) FILTER (amount < 0), 0) AS refunds
FROM (SELECT *, price::DOUBLE * (1 - discount::DOUBLE) AS amount FROM ${priced_purchases})
GROUP BY product_id
