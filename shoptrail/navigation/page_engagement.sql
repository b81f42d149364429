WITH ordered AS (
    SELECT page,
           row_number() OVER in_order = 1 AS is_entry,
           lead(timestamp_page) OVER in_order - timestamp_page::BIGINT AS gap
    FROM staged_views
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
)
SELECT page,
       count(*) AS page_count,
       count(*) FILTER (is_entry) AS entries,
       count(*) FILTER (gap IS NULL) AS exits,
       count(*) FILTER (is_entry AND gap IS NULL) AS bounces,
       count(*) FILTER (gap <= 1800) AS timed_views,
       avg(gap) FILTER (gap <= 1800) AS mean_dwell
FROM ordered
GROUP BY page
