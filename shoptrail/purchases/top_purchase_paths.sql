WITH buying AS (
    SELECT user_id, session_id, min(timestamp_trans) AS bought_at FROM staged_trans GROUP BY ALL
), arrivals AS (
    SELECT user_id, session_id, timestamp_page, page
    FROM staged_views JOIN buying USING (user_id, session_id)
    WHERE timestamp_page <= bought_at
    QUALIFY page IS DISTINCT FROM
        lag(page) OVER (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
), paths AS (
    SELECT list(page ORDER BY timestamp_page, page) AS pages
    FROM arrivals
    GROUP BY user_id, session_id
)
SELECT array_to_string(pages[greatest(len(pages) - 3, 1):], ' > ') AS page_path,
       count(*) AS session_count,
       rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM paths
GROUP BY page_path
QUALIFY rank <= 100
