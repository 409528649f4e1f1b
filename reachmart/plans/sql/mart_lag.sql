-- How far tables published at the last refresh lag each feed.
WITH users AS (
    SELECT feed, user_id, count(*) AS in_source,
           count(*) FILTER (loaded_at IS NULL OR loaded_at < TIMESTAMP '2025-03-23') AS in_mart
    FROM ${feed_rows}
    GROUP BY feed, user_id
)
SELECT feed,
       coalesce(sum(in_source), 0)::BIGINT AS source_rows,
       coalesce(sum(in_mart), 0)::BIGINT AS landed_rows,
       coalesce(sum(in_mart), 0)::BIGINT AS mart_total,
       count(user_id) FILTER (in_mart = 0) AS users_missing,
       count(user_id) FILTER (in_mart > 0 AND in_mart < in_source) AS users_behind
FROM (VALUES ('card_sends'), ('card_impressions'), ('card_clicks'), ('purchase_events')) AS feeds (feed)
LEFT JOIN users USING (feed)
GROUP BY feed
