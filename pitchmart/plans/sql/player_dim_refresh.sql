SELECT player_id, version, player_name, prev_team_id, team_id AS curr_team_id, prev_pos_name, pos_name AS curr_pos_name,
    run_date AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM player_versions WHERE schedule = 'quarterly'
