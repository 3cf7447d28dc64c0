SELECT grouping(team_name, stadium_name, month_start)::INT AS rolled_up, team_name, stadium_name, month_start,
    count(*) AS sides, sum(if(at_home, scored, 0))::BIGINT AS home_goals,
    sum(if(at_home, 0, scored))::BIGINT AS away_goals
FROM sides WHERE known
GROUP BY CUBE (team_name, stadium_name, month_start) HAVING count(*) > 0
