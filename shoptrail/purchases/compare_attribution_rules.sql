WITH pairs AS (
    SELECT page,
           timestamp_trans::BIGINT - timestamp_page AS delta,
           rank() OVER (PARTITION BY user_id, session_id ORDER BY delta) = 1 AS is_last,
           rank() OVER (PARTITION BY user_id, session_id ORDER BY abs(delta)) = 1 AS is_nearest,
           row_number() OVER (PARTITION BY trans_no ORDER BY delta < 0, delta, page DESC) = 1
               AND delta >= 0 AS is_preceding
    FROM staged_views
    JOIN (SELECT *, row_number() OVER () AS trans_no FROM staged_trans) USING (user_id, session_id)
)
SELECT page,
       count(*) FILTER (is_last) AS last_page,
       count(*) FILTER (is_nearest) AS nearest_page,
       count(*) FILTER (is_preceding) AS preceding_page
FROM pairs
WHERE is_last OR is_nearest OR is_preceding
GROUP BY page
