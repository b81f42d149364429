WITH daily AS (
    SELECT DATE '1970-01-01' + floor(timestamp_page / 86400)::INT AS event_date,
           page,
           count(*) AS page_count
    FROM staged_views
    GROUP BY ALL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY event_date ORDER BY page_count DESC)::INT AS rank,
           page_count / sum(page_count) OVER (PARTITION BY event_date) AS share
    FROM daily
)
SELECT ranked.*, coalesce(earlier.page_count, 0) AS count_week_before
FROM ranked
LEFT JOIN daily AS earlier
    ON earlier.page = ranked.page AND earlier.event_date = ranked.event_date - 7
WHERE rank <= 10
