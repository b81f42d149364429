WITH staged AS (
    SELECT 'staged_views' AS table_name, user_id, session_id, timestamp_page::BIGINT AS event_time,
           page, created_on
    FROM staged_views
    UNION ALL
    SELECT 'staged_trans', user_id, session_id, timestamp_trans, NULL, created_on FROM staged_trans
), states AS (
    SELECT false AS is_after, * FROM staged
    UNION ALL
    SELECT true, * FROM staged
    QUALIFY max(created_on) OVER (PARTITION BY user_id) >= TIMESTAMPTZ '2024-03-18 00:00:00+00'
), pairs AS (
    SELECT is_after,
           user_id,
           v.page,
           t.event_time - v.event_time AS delta,
           delta = min(delta) OVER session AS is_smallest,
           delta = max(delta) OVER session AS is_largest
    FROM states AS v JOIN states AS t USING (is_after, user_id, session_id)
    WHERE v.table_name = 'staged_views' AND t.table_name = 'staged_trans'
    WINDOW session AS (PARTITION BY is_after, user_id, session_id)
), measures AS (
    SELECT is_after, table_name, user_id AS subject, count(*)::DOUBLE AS measure, NULL::INT AS rank
    FROM states GROUP BY is_after, table_name, user_id
    UNION ALL
    SELECT is_after, 'page_hits', page, count(*),
           rank() OVER (PARTITION BY is_after ORDER BY count(*) DESC)::INT
    FROM states WHERE table_name = 'staged_views' GROUP BY is_after, page
    UNION ALL
    SELECT is_after, 'page_users', page, count(DISTINCT (user_id, session_id)), NULL
    FROM states WHERE table_name = 'staged_views' GROUP BY is_after, page
    UNION ALL
    SELECT is_after, 'page_trans', page, count(*), NULL
    FROM pairs WHERE is_smallest GROUP BY is_after, page
    UNION ALL
    SELECT is_after, 'user_purchasing_time', user_id,
        (sign(sum(delta)) * ((abs(sum(delta)) * 200 + count(*)) // (2 * count(*))))::BIGINT / 100,
        NULL
    FROM pairs WHERE is_largest GROUP BY is_after, user_id
)
SELECT table_name,
       subject,
       max(measure) FILTER (NOT is_after) AS old_measure,
       max(measure) FILTER (is_after) AS new_measure,
       max(rank) FILTER (is_after) AS new_rank
FROM measures
GROUP BY table_name, subject
