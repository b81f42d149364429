WITH profiled (table_name, column_name) AS (
    VALUES ('view_feed', 'user_id'), ('view_feed', 'session_id'),
           ('view_feed', 'timestamp_page'), ('view_feed', 'page'),
           ('trans_feed', 'user_id'), ('trans_feed', 'session_id'),
           ('trans_feed', 'timestamp_trans'), ('trans_feed', 'transaction_kind')
), cells AS (
    SELECT 'view_feed' AS table_name,
           unnest(['user_id', 'session_id', 'timestamp_page', 'page']) AS column_name,
           unnest([user_id, session_id, timestamp_page::VARCHAR, page]) AS value
    FROM view_feed
    UNION ALL
    SELECT 'trans_feed',
           unnest(['user_id', 'session_id', 'timestamp_trans', 'transaction_kind']),
           unnest([user_id, session_id, timestamp_trans::VARCHAR, transaction_kind])
    FROM trans_feed
), frequencies AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name,
       column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM profiled LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name
