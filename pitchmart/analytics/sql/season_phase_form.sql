SELECT team_name, season, phase, count(*) AS matches, sum(scored)::BIGINT AS goals, avg(scored) AS goals_per_match
FROM (
    SELECT *, (ntile(3) OVER (PARTITION BY team_name, season ORDER BY match_date, opponent, at_home DESC))::INT AS phase
    FROM sides WHERE known
)
GROUP BY ALL
