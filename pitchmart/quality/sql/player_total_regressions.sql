WITH figures AS (
    UNPIVOT (SELECT DISTINCT * FROM player_stats) ON appearances, substitutions, goals, penalties
    INTO NAME measure VALUE new_value
)
SELECT line_id, measure, team, jersey_no, player, lag(line_id) OVER earlier AS previous_line_id,
    lag(new_value) OVER earlier AS previous_value, new_value
FROM figures
WINDOW earlier AS (PARTITION BY team, jersey_no, player, measure ORDER BY line_id)
QUALIFY new_value < previous_value
