WITH hourly AS (
    SELECT floor(timestamp_page / 3600)::INT AS hour_no, count(*) AS n
    FROM staged_views
    GROUP BY ALL
), grid AS (
    SELECT day_no, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT DISTINCT floor(hour_no / 24)::INT AS day_no FROM hourly)
), counted AS (
    SELECT DATE '1970-01-01' + day_no AS event_date,
           hour_of_day,
           coalesce(n, 0) AS view_count,
           median(view_count) OVER (PARTITION BY hour_of_day) AS usual_count
    FROM grid LEFT JOIN hourly ON hour_no = day_no * 24 + hour_of_day
), spread AS (
    SELECT *,
           median(abs(view_count - usual_count)) OVER (PARTITION BY hour_of_day) AS usual_deviation
    FROM counted
)
SELECT *,
       CASE WHEN view_count - usual_count > 4 * greatest(usual_deviation, 1) THEN 'high'
            WHEN usual_count - view_count > 4 * greatest(usual_deviation, 1) THEN 'low'
            ELSE 'normal' END AS verdict
FROM spread
