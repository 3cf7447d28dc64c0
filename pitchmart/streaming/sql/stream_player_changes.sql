SELECT player_name, run_date AS changed_on, team_name, pos_name, prev_team_name, prev_pos_name
FROM player_moves WHERE schedule = 'each_delivery'
