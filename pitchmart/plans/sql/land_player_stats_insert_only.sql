SELECT * FROM player_stats QUALIFY row_number() OVER (PARTITION BY team, jersey_no, player ORDER BY line_id) = 1
