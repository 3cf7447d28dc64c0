SELECT team_name,
    (SELECT count(*) FROM player_moves v WHERE schedule = 'quarterly' AND v.team_id = t.team_id) AS player_versions,
    (SELECT count(DISTINCT (player_name, pos_name)) FROM player_moves v
        WHERE schedule = 'quarterly' AND v.team_id = t.team_id) AS player_fact_rows,
    (SELECT count(*) FROM quarterly_matches WHERE home_team_id = t.team_id) AS home_matches
FROM teams t
