WITH uses(name_kind, spelling) AS (
    SELECT 'team', unnest([home_team, away_team]) FROM match_results
    UNION ALL SELECT unnest(['team', 'player', 'position']), unnest([team, player, pos_name]) FROM player_stats
    UNION ALL SELECT 'team', team FROM standings
)
SELECT name_kind, lower(rtrim(spelling, ' ')) AS folded_name, count(*) AS spellings, sum(n)::BIGINT AS occurrences,
    first(spelling ORDER BY n DESC, spelling) AS usual_spelling
FROM (SELECT *, count(*) AS n FROM uses WHERE spelling IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
