WITH numbered AS (
    SELECT row_number() OVER () AS trans_no, user_id, timestamp_trans::BIGINT AS bought_at
    FROM staged_trans
), touches AS (
    SELECT trans_no,
           page,
           (timestamp_page = min(timestamp_page) OVER (PARTITION BY trans_no))::INT AS is_first,
           (timestamp_page = max(timestamp_page) OVER (PARTITION BY trans_no))::INT AS is_last
    FROM numbered JOIN staged_views USING (user_id)
    WHERE timestamp_page BETWEEN bought_at - 604800 AND bought_at
), credits AS (
    SELECT page,
           is_first / sum(is_first) OVER (PARTITION BY trans_no) AS first_touch,
           is_last / sum(is_last) OVER (PARTITION BY trans_no) AS last_touch,
           1 / count(*) OVER (PARTITION BY trans_no) AS equal_share
    FROM touches
)
SELECT page,
       fsum(first_touch) AS first_touch,
       fsum(last_touch) AS last_touch,
       fsum(equal_share) AS equal_share
FROM credits
GROUP BY page
