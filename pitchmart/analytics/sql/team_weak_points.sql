WITH figures AS (
    SELECT team_name, if(at_home, 'home', 'away') || '_attack' AS measure, scored AS goals FROM sides WHERE known
    UNION ALL
    SELECT team_name, if(at_home, 'home', 'away') || '_defence', conceded FROM sides WHERE known
),
own AS (SELECT team_name, measure, sum(goals) AS goals, count(*) AS n FROM figures GROUP BY ALL),
league AS (SELECT measure, sum(goals) AS all_goals, count(*) AS all_n FROM figures GROUP BY ALL),
worse AS (
    SELECT *, abs(goals * all_n - all_goals * n) AS excess FROM own JOIN league USING (measure)
    WHERE if(measure LIKE '%attack', goals * all_n < all_goals * n, goals * all_n > all_goals * n)
)
SELECT team_name, measure, goals / n AS team_value, all_goals / all_n AS league_value, excess / (n * all_n) AS gap,
    (SELECT count(*) FROM worse o WHERE o.team_name = w.team_name
        AND (-o.excess * w.n, o.measure) <= (-w.excess * o.n, w.measure))::INT AS weakness_no
FROM worse w
