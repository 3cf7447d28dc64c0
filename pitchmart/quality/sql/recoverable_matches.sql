WITH spellings AS (
    SELECT team_name AS spelling, team_name FROM teams
    UNION ALL SELECT unknown_name, suggested_team FROM team_suggestions WHERE suggested_team IS NOT NULL
)
SELECT match_date, h.team_name AS home_team, a.team_name AS away_team, line_id,
    r.home_team AS sent_home_team, r.away_team AS sent_away_team, home_goals, away_goals
FROM reports r JOIN spellings h ON h.spelling = r.home_team JOIN spellings a ON a.spelling = r.away_team
WINDOW one_match AS (PARTITION BY match_date, h.team_name, a.team_name)
QUALIFY line_id = min(line_id) OVER one_match AND NOT bool_or(known) OVER one_match
