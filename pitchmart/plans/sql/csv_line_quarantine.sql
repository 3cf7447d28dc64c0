SELECT line_id, load_date, feed, sender, line_no, len(fields)::INT AS field_count, reason, column_name
FROM judged_lines WHERE reason IS NOT NULL
