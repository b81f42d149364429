WITH sessions AS (
    SELECT min(timestamp_page)::BIGINT AS opened, max(timestamp_page)::BIGINT AS closed
    FROM staged_views
    GROUP BY user_id, session_id
), candidates AS (
    -- A day's peak is first reached at midnight or when a session opens.
    SELECT opened AS peak_time FROM sessions
    UNION
    SELECT floor(timestamp_page / 86400)::BIGINT * 86400 FROM staged_views
), levels AS (
    SELECT DATE '1970-01-01' + floor(peak_time / 86400)::INT AS event_date,
           count(*) AS peak_sessions,
           peak_time
    FROM candidates JOIN sessions ON peak_time BETWEEN opened AND closed
    GROUP BY peak_time
)
SELECT * FROM levels
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY peak_sessions DESC, peak_time) = 1
