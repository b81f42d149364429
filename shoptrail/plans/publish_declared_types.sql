WITH picked AS (
    SELECT user_id, timestamp_trans::BIGINT - timestamp_page AS delta
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
    QUALIFY rank() OVER (PARTITION BY user_id, session_id ORDER BY delta DESC) = 1
), means AS (
    SELECT user_id,
           (sign(sum(delta)) * ((abs(sum(delta)) * 200 + count(*)) // (2 * count(*))))::BIGINT
               AS hundredths
    FROM picked
    GROUP BY user_id
)
SELECT user_id,
       try_cast(hundredths * 0.01 AS DECIMAL(10, 2)) AS purchace_time_per_user,
       abs(hundredths) <= 9999999999 AS published
FROM means
