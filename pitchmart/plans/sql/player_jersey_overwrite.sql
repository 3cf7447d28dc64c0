SELECT player_name, version, team_name, pos_name, latest.jersey_no
FROM player_versions
JOIN (
    SELECT schedule, player_name, last(jersey_no ORDER BY run_date) AS jersey_no FROM qualified_by_run GROUP BY ALL
) latest USING (schedule, player_name)
WHERE schedule = 'quarterly'
