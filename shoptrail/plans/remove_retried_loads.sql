WITH staged AS (
    SELECT 'views' AS log_name, user_id, session_id, timestamp_page::BIGINT AS event_time,
           page AS detail, created_on
    FROM staged_views
    UNION ALL
    SELECT 'trans', user_id, session_id, timestamp_trans, transaction_kind, created_on
    FROM staged_trans
), contents AS (
    SELECT *, floor(epoch_us(created_on) / 86400e6) AS load_day, count(*) AS copies
    FROM staged
    GROUP BY ALL
), loads AS (
    SELECT log_name, created_on, count(*) AS row_count FROM staged GROUP BY ALL
), covered AS (
    SELECT log_name, a.created_on, b.created_on AS retried_on, sum(a.copies)::BIGINT AS row_count
    FROM contents AS a
    JOIN contents AS b USING (log_name, load_day, user_id, session_id, event_time, detail)
    WHERE b.created_on > a.created_on AND b.copies >= a.copies
    GROUP BY ALL
)
SELECT log_name,
       created_on,
       row_count,
       max(retried_on) AS superseded_by,
       CASE WHEN superseded_by IS NULL THEN row_count ELSE 0 END AS rows_kept
FROM loads LEFT JOIN covered USING (log_name, created_on, row_count)
GROUP BY log_name, created_on, row_count
