WITH viewing AS (
    SELECT user_id, session_id, min(timestamp_page)::BIGINT AS opened, max(timestamp_page) AS closed
    FROM staged_views
    GROUP BY ALL
), buying AS (
    SELECT user_id, session_id, min(timestamp_trans) AS bought_at FROM staged_trans GROUP BY ALL
), histogram AS (
    SELECT greatest(coalesce(bought_at, closed) - opened, 0) // 60 AS duration_minutes,
           count(bought_at) AS purchases,
           count(*) - count(bought_at) AS censored
    FROM viewing LEFT JOIN buying USING (user_id, session_id)
    GROUP BY ALL
), exposed AS (
    SELECT duration_minutes,
           sum(purchases + censored) OVER (ORDER BY duration_minutes DESC)::BIGINT AS at_risk,
           purchases,
           censored
    FROM histogram
)
SELECT *, product(1 - purchases / at_risk) OVER (ORDER BY duration_minutes) AS survival
FROM exposed
