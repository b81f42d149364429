WITH seconds AS (
    SELECT user_id, session_id, timestamp_page::BIGINT AS viewed_at, max(page) AS page
    FROM staged_views
    GROUP BY ALL
)
SELECT t.user_id,
       t.session_id,
       t.timestamp_trans::BIGINT AS timestamp_trans,
       t.transaction_kind,
       v.page,
       t.timestamp_trans - v.viewed_at AS seconds_since_view
FROM staged_trans AS t
ASOF LEFT JOIN seconds AS v
    ON t.user_id = v.user_id AND t.session_id = v.session_id AND t.timestamp_trans >= v.viewed_at
