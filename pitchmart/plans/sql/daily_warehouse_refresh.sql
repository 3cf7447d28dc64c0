WITH additions(table_name, added_in) AS (
    SELECT 'player_dim', run_no FROM player_moves
    UNION ALL SELECT 'player_fact', min(run_no) FROM player_moves GROUP BY player_name, team_id, pos_name
    UNION ALL SELECT 'match_fact', run_no FROM quarterly_matches
)
SELECT run_no, t.table_name, count(added_in) AS rows_added
FROM (
    SELECT run_no, unnest(['player_dim', 'player_fact', 'match_fact']) AS table_name
    FROM runs WHERE schedule = 'quarterly'
) t
LEFT JOIN additions a ON a.table_name = t.table_name AND added_in = run_no
GROUP BY ALL
