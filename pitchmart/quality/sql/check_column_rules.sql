WITH cells(table_name, column_name, lengths) AS (
    SELECT 'match_results', 'match_date', list(if(match_date IS NULL, NULL, -1)) FROM match_results
    UNION ALL SELECT 'match_results', 'home_team', list(length(home_team)) FROM match_results
    UNION ALL SELECT 'match_results', 'score', list(length(score)) FROM match_results
    UNION ALL SELECT 'match_results', 'away_team', list(length(away_team)) FROM match_results
    UNION ALL SELECT 'player_stats', 'team', list(length(team)) FROM player_stats
    UNION ALL SELECT 'player_stats', 'player', list(length(player)) FROM player_stats
    UNION ALL SELECT 'player_stats', 'pos_name', list(length(pos_name)) FROM player_stats
    UNION ALL SELECT 'standings', 'pos', list(if(pos IS NULL, NULL, -1)) FROM standings
    UNION ALL SELECT 'standings', 'team', list(length(team)) FROM standings
    UNION ALL SELECT 'stadiums', 'stadium_name', list(length(stadium_name)) FROM stadiums
)
-- A length of -1 stands for a value that is not text.
SELECT table_name, column_name, coalesce(len(lengths), 0) AS row_count,
    coalesce(len(lengths) - list_count(lengths), 0) AS null_rows,
    coalesce(len([n FOR n IN lengths IF n > 50]), 0) AS too_long_rows,
    nullif(list_max(lengths), -1)::INT AS max_length
FROM cells
