WITH per_player AS (
    SELECT team AS team_name, player, coalesce(sum(goals), 0) AS scored,
        coalesce(sum(yellow_cards) FILTER (isfinite(yellow_cards)), 0) AS yellow,
        coalesce(sum(red_cards) FILTER (isfinite(red_cards)), 0) AS red
    FROM landed_players WHERE team IS NOT NULL AND player IS NOT NULL GROUP BY ALL
)
SELECT team_name, count(*) AS players, sum(scored)::BIGINT AS goals, sum(yellow) AS yellow_cards, sum(red) AS red_cards,
    first(player ORDER BY scored DESC, player) AS top_scorer,
    CASE WHEN sum(scored) > 0 THEN max(scored) / sum(scored) END AS top_scorer_share
FROM per_player GROUP BY team_name
