WITH picked AS (
    SELECT page
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
    QUALIFY rank() OVER (
        PARTITION BY user_id, session_id ORDER BY abs(timestamp_trans::BIGINT - timestamp_page)
    ) = 1
)
SELECT page, count(*) AS trans_per_page FROM picked GROUP BY page
