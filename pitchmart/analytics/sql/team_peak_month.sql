SELECT team_name, season, first(month_start ORDER BY goals DESC, month_start) AS peak_month,
    max(goals)::BIGINT AS peak_goals, sum(goals)::BIGINT AS season_goals, count(*)::INT AS months_played
FROM (SELECT team_name, season, month_start, sum(scored) AS goals FROM sides WHERE known GROUP BY ALL)
GROUP BY team_name, season
