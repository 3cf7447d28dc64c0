SELECT team_name, month_start, count(*) AS matches, sum(scored)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against
FROM sides GROUP BY ALL
