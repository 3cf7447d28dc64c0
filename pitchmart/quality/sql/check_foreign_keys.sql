WITH named(child_column, orphan_value, load_date) AS (
    SELECT 'match_results.home_team', home_team, load_date FROM match_results
    UNION ALL SELECT 'match_results.away_team', away_team, load_date FROM match_results
    UNION ALL SELECT 'player_stats.team', team, load_date FROM player_stats
),
missing AS (
    SELECT * FROM named ANTI JOIN teams ON team_name = orphan_value
    UNION ALL SELECT 'standings.pos', pos::TEXT, load_date FROM standings ANTI JOIN stadiums ON stadium_id = pos
)
SELECT child_column, orphan_value, count(*) AS row_count, min(load_date) AS earliest_load, max(load_date) AS latest_load
FROM missing WHERE orphan_value IS NOT NULL GROUP BY ALL
