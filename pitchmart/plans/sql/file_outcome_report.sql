WITH files AS (
    SELECT f.load_date, f.feed, f.sender, count(j.line_id) AS data_lines, count(reason) AS bad_lines,
        min(j.line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
        first(if(reason = 'field_count', len(fields) || ' fields', 'a bad ' || column_name) ORDER BY j.line_no)
            FILTER (reason IS NOT NULL) AS fault
    FROM feed_lines f SEMI JOIN feed_layouts USING (feed) LEFT JOIN judged_lines j USING (line_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (fault), if(bad_lines = 0, 'succeeded', 'failed') AS status,
    if(bad_lines = 0, 'Load completed successfully: ' || data_lines || ' lines.',
        'Error occurred: line ' || first_bad_line || ' has ' || fault || '.') AS message
FROM files
