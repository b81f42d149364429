WITH spans AS (
    SELECT *,
           lead(timestamp_page, 29) OVER (PARTITION BY user_id, session_id ORDER BY timestamp_page)
               - timestamp_page::BIGINT AS seconds_for_30_views
    FROM staged_views
), flagged AS (
    SELECT page,
           coalesce(min(seconds_for_30_views) OVER (PARTITION BY user_id, session_id) < 60, false)
               AS automated
    FROM spans
)
SELECT page,
       count(*) FILTER (NOT automated) AS page_count,
       count(*) FILTER (automated) AS automated_count,
       rank() OVER (ORDER BY page_count DESC)::INT AS rank
FROM flagged
GROUP BY page
