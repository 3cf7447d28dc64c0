WITH pooled AS (
    SELECT *, sum(goals) OVER (PARTITION BY pos_name) AS pos_goals,
        sum(appearances) OVER (PARTITION BY pos_name) AS pos_appearances
    FROM current_players WHERE goals IS NOT NULL AND appearances IS NOT NULL
)
SELECT player_name, team_name, pos_name, appearances, goals, pos_goals / pos_appearances AS position_rate
FROM pooled
WHERE pos_appearances > 0 AND appearances >= 10 AND 2 * goals * pos_appearances < pos_goals * appearances
