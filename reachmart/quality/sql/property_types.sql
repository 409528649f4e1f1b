-- Rows per feed, top-level JSON member and type.
WITH objects AS (
    SELECT feed, row_number() OVER () AS row_id, CASE WHEN json_valid(properties) THEN properties::JSON END AS body
    FROM ${feed_rows}
), members AS (
    SELECT feed, row_id, member.key AS property, arg_min(member.type, member.id) AS kind
    FROM objects, json_each(body) AS member
    WHERE json_type(body) = 'OBJECT'
    GROUP BY ALL
)
SELECT feed, property,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
            ELSE 'number'
       END AS json_type,
       count(*) AS row_count
FROM members
GROUP BY ALL
