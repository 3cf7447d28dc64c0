SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
    year, month, day, count(*) AS matches, sum(home_goals + away_goals)::BIGINT AS goals,
    count(*) FILTER (home_goals > away_goals) AS home_wins, count(*) FILTER (home_goals = away_goals) AS draws,
    count(*) FILTER (home_goals < away_goals) AS away_wins
FROM (
    SELECT *, year(match_date)::INT AS year, month(match_date)::INT AS month, day(match_date)::INT AS day
    FROM played WHERE known
)
GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0
