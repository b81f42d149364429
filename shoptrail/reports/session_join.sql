SELECT user_id,
       session_id,
       timestamp_page::BIGINT AS timestamp_page,
       timestamp_trans::BIGINT AS timestamp_trans,
       page,
       timestamp_trans::BIGINT - timestamp_page AS timestamp_delta
FROM staged_views JOIN staged_trans USING (user_id, session_id)
