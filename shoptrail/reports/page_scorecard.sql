WITH picked AS (
    SELECT page
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
    QUALIFY rank() OVER (
        PARTITION BY user_id, session_id ORDER BY timestamp_trans::BIGINT - timestamp_page
    ) = 1
), credits AS (
    SELECT page, count(*) AS credit FROM picked GROUP BY page
), figures AS (
    SELECT page,
           count(*) AS page_count,
           count(DISTINCT (user_id, session_id)) AS session_count,
           count(DISTINCT user_id) AS user_count,
           count(DISTINCT (user_id, session_id)) FILTER (bought) AS buying_sessions
    FROM staged_views
    LEFT JOIN (SELECT DISTINCT user_id, session_id, true AS bought FROM staged_trans)
        USING (user_id, session_id)
    GROUP BY page
)
SELECT page,
       page_count,
       rank() OVER (ORDER BY page_count DESC)::INT AS rank,
       session_count,
       user_count,
       coalesce(credit, 0) AS trans_per_page,
       buying_sessions,
       buying_sessions / session_count AS conversion_rate
FROM figures LEFT JOIN credits USING (page)
