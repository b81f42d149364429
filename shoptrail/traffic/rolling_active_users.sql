WITH active AS (
    SELECT DISTINCT user_id, DATE '1970-01-01' + floor(timestamp_page / 86400)::INT AS active_on
    FROM staged_views
), dated AS (
    SELECT *, min(active_on) OVER (PARTITION BY user_id) AS first_on FROM active
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (active_on = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_on = event_date) AS new_users
FROM (SELECT DISTINCT active_on AS event_date FROM active)
JOIN dated ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
