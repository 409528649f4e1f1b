-- Every custom event with its known members as typed columns, and what didn't fit.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(properties) THEN
        CASE WHEN json_type(properties) = 'OBJECT' THEN properties::JSON END END AS body
    FROM custom_events
), members AS (
    SELECT *,
           [CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END
            FOR value IN json_extract(body, ['/product_id', '/term'])] AS texts,
           [CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END
            FOR value IN json_extract(body, ['/price', '/quantity', '/hits', '/stars', '/cart/total'])] AS numbers,
           CASE WHEN json_type(body, '/filters') = 'ARRAY' AND json_type(body, '$.filters[*]') <@ ['VARCHAR']
                THEN body ->> '$.filters[*]' END AS filters,
           [kind FOR kind IN json_type(
               body, ['/product_id', '/term', '/price', '/quantity', '/hits', '/stars', '/cart/total', '/filters']
           ) IF kind <> 'NULL'] AS present
    FROM parsed
)
SELECT event_id, user_id, time, event_name, texts[1] AS product_id, texts[2] AS term, numbers[1] AS price,
       numbers[2] AS quantity, numbers[3] AS hits, numbers[4] AS stars, filters, numbers[5] AS cart_total,
       coalesce(len(present) - list_count(texts) - list_count(numbers) - (filters IS NOT NULL)::INT, 0)::INT AS misfits,
       properties IS NOT NULL AND body IS NULL AS malformed
FROM members
