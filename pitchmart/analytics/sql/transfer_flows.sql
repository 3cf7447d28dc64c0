SELECT prev_team_name AS from_team, team_name AS to_team, count(*) AS transfers, count(DISTINCT player_name) AS players,
    count(*) FILTER (pos_name <> prev_pos_name) AS position_changes, max(run_date) AS latest_transfer
FROM player_moves WHERE schedule = 'each_delivery' AND team_name <> prev_team_name
GROUP BY ALL
