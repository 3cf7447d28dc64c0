WITH positions AS (
    SELECT row_number() OVER (ORDER BY pos_name NULLS FIRST) AS pos_id, pos_name FROM landed_players GROUP BY pos_name
)
SELECT 'stadium_dim' AS dimension, stadium_id AS member_id, stadium_name AS member_name,
    NULL::BIGINT AS stadium_id, NULL::BIGINT AS team_id, NULL::BIGINT AS pos_id
FROM stadiums
UNION ALL SELECT 'team_dim', team_id, team_name, team_id, NULL, NULL FROM teams
UNION ALL SELECT 'pos_dim', pos_id, pos_name, NULL, NULL, NULL FROM positions
UNION ALL
SELECT DISTINCT 'date_dim', strftime(match_date, '%Y%m%d')::BIGINT, NULL, NULL, NULL, NULL
FROM match_results WHERE match_date IS NOT NULL
UNION ALL
SELECT 'player_dim', row_number() OVER (ORDER BY player_name), player_name, NULL, team_id, pos_id
FROM current_players JOIN positions USING (pos_name)
