WITH months AS (
    SELECT DISTINCT player AS player_name, date_trunc('month', load_date)::DATE AS month_start FROM player_stats
),
month_end_rows AS (
    SELECT * FROM months JOIN player_stats ON player = player_name AND load_date <= last_day(month_start)
    QUALIFY row_number() OVER (PARTITION BY player, month_start, team, jersey_no ORDER BY line_id DESC) = 1
),
totals AS (
    SELECT player_name, month_start, coalesce(sum(appearances), 0)::BIGINT AS total_appearances,
        coalesce(sum(goals), 0)::BIGINT AS total_goals
    FROM month_end_rows GROUP BY ALL
)
SELECT *, total_appearances - lag(total_appearances, 1, 0) OVER career AS appearances_added,
    total_goals - lag(total_goals, 1, 0) OVER career AS goals_added
FROM totals WINDOW career AS (PARTITION BY player_name ORDER BY month_start)
