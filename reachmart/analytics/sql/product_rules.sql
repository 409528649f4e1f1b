-- Rules from a set of products to a further one, where two or more baskets hold them all.
WITH RECURSIVE items AS (
    SELECT DISTINCT user_id, time, product_id FROM ${sales} WHERE product_id IS NOT NULL
), subsets AS (
    SELECT user_id, time, [product_id] AS products FROM items
    UNION ALL
    SELECT user_id, time, list_append(products, product_id)
    FROM subsets JOIN items USING (user_id, time) WHERE product_id > products[-1]
), sets AS (
    SELECT products, count(*) AS baskets FROM subsets GROUP BY products HAVING baskets >= 2
), rules AS (
    SELECT [product FOR product IN products IF product <> consequent] AS antecedent, consequent, baskets
    FROM (SELECT *, unnest(products) AS consequent FROM sets)
)
SELECT antecedent, consequent, rules.baskets, rules.baskets / given.baskets AS confidence,
       confidence / (alone.baskets / (SELECT count(DISTINCT (user_id, time)) FROM items)) AS lift
FROM rules JOIN sets AS given ON given.products = antecedent JOIN sets AS alone ON alone.products = [consequent]
