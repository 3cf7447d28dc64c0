WITH days AS (
    SELECT team_name, match_date, season, sum(points)::BIGINT AS day_points, sum(scored - conceded) AS difference
    FROM sides GROUP BY ALL
)
SELECT team_name, match_date, season, day_points,
    (sum(day_points) OVER so_far)::BIGINT AS season_points,
    (sum(difference) OVER so_far)::BIGINT AS season_goal_difference,
    (sum(day_points) OVER (so_far ROWS 4 PRECEDING))::BIGINT AS form_points
FROM days WINDOW so_far AS (PARTITION BY team_name, season ORDER BY match_date)
