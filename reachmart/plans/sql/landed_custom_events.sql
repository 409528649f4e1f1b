-- The custom events as the raw layer holds them.
SELECT user_id, time, properties, ad_id FROM custom_events
