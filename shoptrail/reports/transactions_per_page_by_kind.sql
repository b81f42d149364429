WITH picked AS (
    SELECT page, transaction_kind
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
    QUALIFY rank() OVER (
        PARTITION BY user_id, session_id ORDER BY timestamp_trans::BIGINT - timestamp_page
    ) = 1
)
SELECT page,
       count(*) FILTER (transaction_kind = 'A') AS kind_a,
       count(*) FILTER (transaction_kind = 'B') AS kind_b,
       count(*) FILTER (transaction_kind NOT IN ('A', 'B')) AS kind_other,
       count(*) AS trans_per_page
FROM picked
GROUP BY page
