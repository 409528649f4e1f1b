-- The user mart's counts that would be lower if each event were counted once.
SELECT user_id, metric, count(*) AS production_value, count(DISTINCT event_id) AS development_value
FROM ${feed_rows}
JOIN (
    VALUES ('card_sends', 'number_sends'), ('card_impressions', 'number_impressions'),
           ('card_clicks', 'number_clicks'), ('purchase_events', 'number_purchases')
) AS metrics (feed, metric) USING (feed)
WHERE user_id IS NOT NULL
GROUP BY user_id, metric
HAVING production_value <> development_value
