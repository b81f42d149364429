SELECT user_id,
       session_id,
       'views_only' AS side,
       count(*) AS row_count,
       min(timestamp_page)::BIGINT AS first_time,
       max(timestamp_page)::BIGINT AS last_time,
       session_id IN (SELECT session_id FROM staged_trans) AS matches_other_user
FROM staged_views ANTI JOIN staged_trans USING (user_id, session_id)
GROUP BY user_id, session_id
UNION ALL
SELECT user_id,
       session_id,
       'trans_only',
       count(*),
       min(timestamp_trans),
       max(timestamp_trans),
       session_id IN (SELECT session_id FROM staged_views)
FROM staged_trans ANTI JOIN staged_views USING (user_id, session_id)
GROUP BY user_id, session_id
