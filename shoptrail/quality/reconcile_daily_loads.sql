WITH staged AS (
    SELECT true AS is_view, created_on, timestamp_page AS event_time FROM staged_views
    UNION ALL
    SELECT false, created_on, timestamp_trans FROM staged_trans
), dated AS (
    SELECT *,
           floor(epoch_us(created_on) / 86400e6)::INT AS load_day,
           floor(event_time / 86400)::INT AS event_day
    FROM staged
)
SELECT DATE '1970-01-01' + load_day AS load_date,
       count(DISTINCT created_on) FILTER (is_view) AS view_loads,
       count(DISTINCT created_on) FILTER (NOT is_view) AS trans_loads,
       count(*) FILTER (is_view) AS view_rows,
       count(*) FILTER (NOT is_view) AS trans_rows,
       count(*) FILTER (load_day - event_day >= 2) AS late_rows,
       count(*) FILTER (event_time::BIGINT * 1000000 > epoch_us(created_on)) AS future_rows,
       CASE WHEN bool_and(is_view) THEN 'views_only'
            WHEN bool_and(NOT is_view) THEN 'trans_only'
            ELSE 'complete' END AS status
FROM dated
GROUP BY load_day
