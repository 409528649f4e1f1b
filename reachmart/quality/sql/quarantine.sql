-- The rows that break a validation rule, with a flag for each rule.
SELECT * FROM (
    SELECT feed, event_id,
           trim(coalesce(user_id, ''), ' ') = '' AS missing_user,
           trim(coalesce(content_card_id, product_id, event_name, ''), ' ') = '' AS missing_subject,
           event_date IS NULL AS bad_time,
           CASE WHEN properties IS NULL THEN false
                WHEN json_valid(properties) THEN json_type(properties) <> 'OBJECT'
                ELSE true
           END AS bad_properties
    FROM ${feed_rows}
)
WHERE missing_user OR missing_subject OR bad_time OR bad_properties
