-- The first delivery of every card event, and how often the event was delivered.
SELECT feed, event_id, user_id, time, content_card_id, campaign_id,
       count(*) OVER (PARTITION BY feed, event_id) AS deliveries
FROM ${feed_rows}
WHERE feed IN ('card_sends', 'card_impressions', 'card_clicks')
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, event_id
    ORDER BY loaded_at NULLS FIRST, user_id NULLS LAST, time NULLS LAST,
             content_card_id NULLS LAST, campaign_id NULLS LAST
)
