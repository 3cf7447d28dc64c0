SELECT *, min(load_date) OVER (PARTITION BY team, jersey_no, player) AS first_load_date FROM player_stats
QUALIFY row_number() OVER (PARTITION BY team, jersey_no, player ORDER BY line_id DESC) = 1
