WITH activity AS (
    SELECT user_id, timestamp_page AS event_time, false AS bought FROM staged_views
    UNION ALL
    SELECT user_id, timestamp_trans, true FROM staged_trans
), weekly AS (
    SELECT user_id,
           bought,
           date_trunc('week', DATE '1970-01-01' + floor(event_time / 86400)::INT)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM activity
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weekly GROUP BY cohort_week
)
SELECT cohort_week,
       ((monday - cohort_week) // 7)::INT AS weeks_since,
       cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (bought) AS buyers,
       active_users / cohort_size AS retention
FROM weekly JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, monday, cohort_size
