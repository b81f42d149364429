WITH lines AS (
    SELECT 'views' AS log_name, * FROM view_lines
    UNION ALL
    SELECT 'trans', * FROM trans_lines
), placed AS (
    SELECT *,
           NOT regexp_full_match(line_text, ' *') AS is_written,
           min(line_no) FILTER (is_written) OVER file AS header_no,
           min(delivered_at) OVER file AS arrived
    FROM lines
    WINDOW file AS (PARTITION BY log_name, file_name)
), files AS (
    SELECT log_name, file_name, arrived, list(line_text ORDER BY line_text) AS content
    FROM placed
    WHERE is_written AND line_no > header_no
    GROUP BY log_name, file_name, arrived
)
SELECT log_name,
       file_name,
       first(file_name) OVER (PARTITION BY log_name, content ORDER BY arrived, file_name)
           AS original_file,
       len(content) AS line_count
FROM files
QUALIFY file_name <> original_file
