-- Nulls, blanks, distinct values, skew and length of every text column of the feeds.
WITH text_columns AS (
    SELECT table_name AS feed, column_name
    FROM information_schema.columns
    WHERE data_type = 'VARCHAR'
      AND table_name IN ('card_sends', 'card_impressions', 'card_clicks', 'purchase_events', 'custom_events')
), cells AS (
    SELECT feed, column_name, event_id, value, count(value) OVER (PARTITION BY feed, column_name, value) AS copies
    FROM ${feed_rows} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        user_id, content_card_id, campaign_id, product_id, event_name, properties, ad_id, device_id, platform, country
    ))
)
SELECT feed, column_name,
       count(event_id) AS row_count,
       count(event_id) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_count,
       nullif(max(copies), 0) AS top_count,
       max(length(value))::INTEGER AS max_length
FROM text_columns LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name
