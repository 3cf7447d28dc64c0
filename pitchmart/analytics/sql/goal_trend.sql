WITH periods AS (
    SELECT grain, team_name, date_trunc(grain, match_date)::DATE AS period_start, sum(scored)::BIGINT AS goals
    FROM (SELECT *, unnest(['year', 'month', 'day']) AS grain FROM sides WHERE known)
    GROUP BY ALL
)
SELECT *, goals - lag(goals) OVER (PARTITION BY grain, team_name ORDER BY period_start) AS goals_change FROM periods
