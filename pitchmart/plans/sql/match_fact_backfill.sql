SELECT row_number() OVER (ORDER BY load_date, match_date, home_team_id, away_team_id) AS match_id,
    load_date AS loaded_on, home_team_id, away_team_id, match_date AS date_id, home_team_id AS stadium_id,
    home_goals, away_goals
FROM (
    SELECT * FROM reports WHERE known
    QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY load_date, line_id) = 1
)
