SELECT 'insert_only' AS load_mode, * FROM standings QUALIFY row_number() OVER (PARTITION BY team ORDER BY line_id) = 1
UNION ALL
SELECT 'upsert', * FROM standings QUALIFY row_number() OVER (PARTITION BY team ORDER BY line_id DESC) = 1
