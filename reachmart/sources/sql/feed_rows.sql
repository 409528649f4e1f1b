-- Every row of the five feeds, with the dates derived from its two clocks.
SELECT *,
       CASE WHEN time BETWEEN 1 AND 4102444799 THEN DATE '1970-01-01' + (time // 86400)::INTEGER END AS event_date,
       event_date - dayofweek(event_date)::INTEGER AS week_start,
       loaded_at::DATE + (7 - dayofweek(loaded_at))::INTEGER AS next_run
FROM (
    SELECT 'card_sends' AS feed, * FROM card_sends
    UNION ALL BY NAME SELECT 'card_impressions' AS feed, * FROM card_impressions
    UNION ALL BY NAME SELECT 'card_clicks' AS feed, * FROM card_clicks
    UNION ALL BY NAME SELECT 'purchase_events' AS feed, * FROM purchase_events
    UNION ALL BY NAME SELECT 'custom_events' AS feed, * FROM custom_events
)
