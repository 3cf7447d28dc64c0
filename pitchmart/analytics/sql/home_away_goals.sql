SELECT team_name,
    (sum(scored) FILTER (at_home))::BIGINT AS home_goals,
    (sum(scored) FILTER (NOT at_home))::BIGINT AS away_goals
FROM sides WHERE known
GROUP BY team_name HAVING bool_or(at_home)
