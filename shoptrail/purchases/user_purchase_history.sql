WITH buyers AS (
    SELECT user_id,
           count(*) AS trans_count,
           min(timestamp_trans)::BIGINT AS first_trans_time,
           max(timestamp_trans)::BIGINT AS last_trans_time
    FROM staged_trans
    GROUP BY user_id
), gaps AS (
    SELECT user_id, bought_at - lag(bought_at) OVER (PARTITION BY user_id ORDER BY bought_at) AS gap
    FROM (SELECT DISTINCT user_id, timestamp_trans::BIGINT AS bought_at FROM staged_trans)
), rhythms AS (
    SELECT user_id, median(gap) AS median_gap FROM gaps GROUP BY user_id
)
SELECT user_id,
       coalesce(trans_count, 0) AS trans_count,
       min(timestamp_page)::BIGINT AS first_view_time,
       first_trans_time,
       last_trans_time,
       first_trans_time - first_view_time AS seconds_to_first_purchase,
       CASE WHEN first_trans_time IS NOT NULL
            THEN count(DISTINCT session_id) FILTER (timestamp_page < first_trans_time)
       END AS sessions_before,
       median_gap
FROM staged_views FULL JOIN (buyers JOIN rhythms USING (user_id)) USING (user_id)
GROUP BY user_id, buyers.trans_count, first_trans_time, last_trans_time, median_gap
