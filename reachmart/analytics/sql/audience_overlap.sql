-- Pairs of campaigns with at least two clicking users in common.
WITH members AS (
    SELECT campaign_id, user_id, count(*) OVER (PARTITION BY campaign_id) AS users
    FROM card_clicks WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL GROUP BY campaign_id, user_id
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.users, b.users
HAVING count(*) >= 2
