SELECT DISTINCT r.line_id, r.load_date, CASE
    WHEN r.match_date IS NULL THEN 'no_date'
    WHEN h.team_id IS NULL THEN 'unknown_home_team'
    WHEN a.team_id IS NULL THEN 'unknown_away_team'
    WHEN own.line_id IS NULL THEN 'bad_score'
    WHEN own.home_goals = loaded.home_goals AND own.away_goals = loaded.away_goals THEN 'repeat'
    ELSE 'correction'
END AS reason
FROM match_results r
LEFT JOIN teams h ON h.team_name = r.home_team
LEFT JOIN teams a ON a.team_name = r.away_team
LEFT JOIN reports own ON own.line_id = r.line_id
LEFT JOIN played loaded ON loaded.known AND loaded.match_date = r.match_date
    AND loaded.home_team = r.home_team AND loaded.away_team = r.away_team
WHERE r.line_id IS DISTINCT FROM loaded.line_id
