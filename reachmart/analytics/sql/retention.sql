-- Active members of each weekly cohort in every later week.
WITH active AS (
    SELECT DISTINCT user_id, week_start FROM ${timed_user_rows} WHERE feed <> 'card_sends'
), members AS (
    SELECT user_id, min(week_start) AS cohort_week, count(*) OVER (PARTITION BY min(week_start)) AS cohort_users
    FROM active GROUP BY user_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN members USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_users
