WITH pairs AS (
    SELECT user_id,
           page,
           timestamp_trans::BIGINT - timestamp_page AS delta,
           delta = min(delta) OVER (PARTITION BY user_id, session_id) AS is_smallest,
           delta = max(delta) OVER (PARTITION BY user_id, session_id) AS is_largest
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
), results AS (
    SELECT 'page_hits' AS result_table,
           page AS subject,
           count(*)::DOUBLE AS measure,
           rank() OVER (ORDER BY count(*) DESC)::INT AS rank
    FROM staged_views GROUP BY page
    UNION ALL
    SELECT 'page_users', page, count(DISTINCT (user_id, session_id)), NULL
    FROM staged_views GROUP BY page
    UNION ALL
    SELECT 'page_trans', page, count(*), NULL
    FROM pairs WHERE is_smallest GROUP BY page
    UNION ALL
    SELECT 'user_purchasing_time', user_id,
        (sign(sum(delta)) * ((abs(sum(delta)) * 200 + count(*)) // (2 * count(*))))::BIGINT / 100,
        NULL
    FROM pairs WHERE is_largest GROUP BY user_id
)
SELECT *, '2024-04-15T00:30:00.250Z' AS created_on FROM results
