WITH picked AS (
    SELECT user_id, timestamp_trans::BIGINT - timestamp_page AS delta
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
    QUALIFY rank() OVER (PARTITION BY user_id, session_id ORDER BY delta DESC) = 1
)
SELECT user_id,
       (sign(sum(delta)) * ((abs(sum(delta)) * 200 + count(*)) // (2 * count(*))))::BIGINT / 100
           AS purchace_time_per_user
FROM picked
GROUP BY user_id
