WITH activity AS (
    SELECT user_id, session_id, timestamp_page::BIGINT AS event_time, true AS is_view
    FROM staged_views
    UNION ALL
    SELECT user_id, session_id, timestamp_trans, false FROM staged_trans
), paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM activity
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_time)
               AS visit_no
    FROM paused
)
SELECT user_id,
       visit_no,
       min(event_time) AS start_time,
       max(event_time) AS end_time,
       count(*) FILTER (is_view) AS view_count,
       count(*) FILTER (NOT is_view) AS trans_count,
       count(DISTINCT session_id) AS supplied_sessions
FROM numbered
GROUP BY user_id, visit_no
