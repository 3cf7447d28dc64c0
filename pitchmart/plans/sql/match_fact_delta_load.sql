SELECT row_number() OVER (ORDER BY run_no, match_date, home_team_id, away_team_id) AS match_id,
    home_team_id, away_team_id, match_date AS date_id, home_team_id AS stadium_id, home_goals, away_goals, score
FROM quarterly_matches
