WITH viewing AS (
    SELECT user_id,
           session_id,
           count(*) AS view_count,
           count(DISTINCT page) AS distinct_pages,
           min(timestamp_page)::BIGINT AS first_view_time,
           max(timestamp_page)::BIGINT AS last_view_time,
           first(page ORDER BY timestamp_page, page) AS entry_page,
           last(page ORDER BY timestamp_page, page) AS exit_page
    FROM staged_views
    GROUP BY user_id, session_id
), buying AS (
    SELECT user_id,
           session_id,
           count(*) AS trans_count,
           min(timestamp_trans)::BIGINT AS first_trans_time,
           max(timestamp_trans)::BIGINT AS last_trans_time
    FROM staged_trans
    GROUP BY user_id, session_id
)
SELECT user_id,
       session_id,
       coalesce(view_count, 0) AS view_count,
       coalesce(distinct_pages, 0) AS distinct_pages,
       coalesce(trans_count, 0) AS trans_count,
       first_view_time,
       last_view_time,
       first_trans_time,
       last_trans_time,
       entry_page,
       exit_page
FROM viewing FULL JOIN buying USING (user_id, session_id)
