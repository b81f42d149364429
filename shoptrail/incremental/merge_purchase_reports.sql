WITH valid_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
), valid_trans AS (
    SELECT * FROM trans_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(transaction_kind) <= 1
      AND timestamp_trans BETWEEN -2147483648 AND 2147483647
), all_views AS (
    SELECT unnest(['old', 'new']) AS age, user_id, session_id, timestamp_page, page
    FROM staged_views
    UNION ALL
    SELECT 'new', user_id, session_id, timestamp_page, page FROM valid_views
), all_trans AS (
    SELECT unnest(['old', 'new']) AS age, user_id, session_id, timestamp_trans FROM staged_trans
    UNION ALL
    SELECT 'new', user_id, session_id, timestamp_trans FROM valid_trans
), pairs AS (
    SELECT age, user_id,
           page,
           timestamp_trans::BIGINT - timestamp_page AS delta,
           delta = min(delta) OVER (PARTITION BY age, user_id, session_id) AS is_smallest,
           delta = max(delta) OVER (PARTITION BY age, user_id, session_id) AS is_largest
    FROM all_views JOIN all_trans USING (age, user_id, session_id)
), results AS (
    SELECT age, 'page_trans' AS result_table, page AS subject, count(*)::DOUBLE AS measure
    FROM pairs WHERE is_smallest GROUP BY age, page
    UNION ALL
    SELECT age, 'user_purchasing_time', user_id,
        (sign(sum(delta)) * ((abs(sum(delta)) * 200 + count(*)) // (2 * count(*))))::BIGINT / 100
    FROM pairs WHERE is_largest GROUP BY age, user_id
)
SELECT result_table,
       subject,
       max(measure) FILTER (age = 'old') AS old_measure,
       max(measure) FILTER (age = 'new') AS new_measure
FROM results
GROUP BY result_table, subject
