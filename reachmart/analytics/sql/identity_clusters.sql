-- Each user with the least user id that shared devices and advertising ids connect it to.
WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, kind, handle
    FROM (SELECT user_id, device_id, ad_id FROM ${feed_rows} WHERE user_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (handle FOR kind IN (device_id, ad_id))
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY kind, handle) AS hub
    FROM seen WHERE NOT regexp_full_match(handle, '[-0 ]*')
), links AS (
    SELECT user_id AS a, hub AS b FROM spokes UNION SELECT hub, user_id FROM spokes
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM seen WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
)
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_users
FROM reached
GROUP BY user_id
