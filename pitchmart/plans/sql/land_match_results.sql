SELECT * FROM match_results
QUALIFY row_number() OVER (PARTITION BY match_date, home_team, score, away_team ORDER BY line_id) = 1
