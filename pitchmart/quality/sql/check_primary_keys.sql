WITH keyed(check_name, parts) AS (
    SELECT 'match_fact', [match_date::TEXT, home_team, away_team]
    FROM (SELECT DISTINCT match_date, home_team, score, away_team FROM match_results)
    UNION ALL SELECT 'team_dim', [pos::TEXT] FROM first_entries
    UNION ALL SELECT 'player_delivery', [load_date::TEXT, team, jersey_no::TEXT, player] FROM player_stats
    UNION ALL SELECT 'standings_delivery', [load_date::TEXT, team] FROM standings
)
SELECT check_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, parts[4] AS key_4,
    if(list_count(parts) < len(parts), 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM keyed GROUP BY check_name, parts HAVING problem = 'null_key' OR row_count > 1
