WITH dated AS (
    SELECT *,
           date_trunc('week', DATE '1970-01-01' + floor(timestamp_page / 86400)::INT)::DATE
               AS week_start
    FROM staged_views
)
SELECT ['week_page', 'week', 'page', 'total'][grouping(week_start, page) + 1] AS grain,
       week_start,
       page,
       count(*) AS view_count,
       count(DISTINCT (user_id, session_id)) AS session_count,
       count(DISTINCT user_id) AS user_count
FROM dated
GROUP BY CUBE (week_start, page)
HAVING count(*) > 0
