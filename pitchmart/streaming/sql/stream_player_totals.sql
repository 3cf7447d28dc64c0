SELECT player_name, appearances, goals, penalties, goals_per_appearance, penalties_ratio
FROM profiles_by_run WHERE run_no = 3
