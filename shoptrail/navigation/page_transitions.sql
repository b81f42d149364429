WITH moves AS (
    SELECT page AS from_page,
           lead(page) OVER (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
               AS to_page
    FROM staged_views
)
SELECT from_page,
       to_page,
       count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
