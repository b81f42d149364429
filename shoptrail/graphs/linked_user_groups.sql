WITH RECURSIVE sessions AS (
    SELECT user_id, session_id FROM staged_views
    UNION
    SELECT user_id, session_id FROM staged_trans
), links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS from_user, b.user_id AS to_user
    FROM sessions AS a JOIN sessions AS b USING (session_id)
), reachable AS (
    SELECT from_user AS user_id, to_user AS member FROM links
    UNION
    SELECT user_id, to_user FROM reachable JOIN links ON member = from_user
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY user_id
