WITH totals AS (
    SELECT team_name, count(*) FILTER (at_home) AS home_matches, count(*) FILTER (NOT at_home) AS away_matches,
        coalesce(sum(scored) FILTER (at_home), 0)::BIGINT AS home_goals,
        coalesce(sum(scored) FILTER (NOT at_home), 0)::BIGINT AS away_goals
    FROM sides WHERE known GROUP BY team_name
)
SELECT *, home_goals / nullif(home_matches, 0) AS home_per_match,
    away_goals / nullif(away_matches, 0) AS away_per_match,
    CASE sign(home_goals * nullif(away_matches, 0) - away_goals * nullif(home_matches, 0))
        WHEN 1 THEN 'home' WHEN -1 THEN 'away' WHEN 0 THEN 'equal' END AS stronger_venue
FROM totals
