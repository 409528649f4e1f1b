-- Purchases with the text of their numeric price, if any, and of their usable discount.
SELECT user_id, time, product_id,
       CASE WHEN json_type(body, '/price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN body ->> '/price' END AS price,
       CASE WHEN json_type(body, '/discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND try_cast(body ->> '/discount' AS DOUBLE) BETWEEN 0 AND 1 THEN body ->> '/discount' ELSE '0'
       END AS discount
FROM (SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS body FROM purchase_events)
