-- Rows, known users and the extremes of the click counts in the user mart.
SELECT count(*) AS row_count,
       count(DISTINCT user_id) AS unique_user_count,
       max(number_clicks) AS user_max_clicks,
       min(number_clicks) AS user_min_clicks
FROM ${user_mart}
