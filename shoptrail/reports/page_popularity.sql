SELECT page, count(*) AS page_count, rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM staged_views
GROUP BY page
