SELECT player_name, team_name, pos_name, appearances, goals, goals_per_appearance, penalties, penalties_ratio
FROM qualified_by_run WHERE schedule = 'quarterly'
QUALIFY row_number() OVER (PARTITION BY player_name, team_name, pos_name ORDER BY run_no DESC) = 1
