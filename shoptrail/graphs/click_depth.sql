WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT
           page AS from_page,
           lead(page) OVER (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
               AS to_page
    FROM staged_views
), reached (page, depth, via_page) USING KEY (page) AS (
    SELECT '/home', 0, NULL::VARCHAR
    UNION ALL
    SELECT to_page, min(depth) + 1, min(from_page)
    FROM reached JOIN links ON page = from_page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
    GROUP BY to_page
)
SELECT page, depth, via_page
FROM (SELECT DISTINCT page FROM staged_views) LEFT JOIN reached USING (page)
