SELECT row_number() OVER (ORDER BY min(run_no), pos_name NULLS FIRST) AS pos_id, pos_name, min(run_no) AS run_no
FROM landed_by_run WHERE schedule = 'quarterly' GROUP BY pos_name
