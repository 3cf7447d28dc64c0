WITH all_rows AS (
    SELECT *, false AS from_file FROM match_results
    UNION ALL BY NAME SELECT *, true AS from_file FROM csv_matches SEMI JOIN accepted_lines USING (line_id)
),
loaded AS (
    SELECT * FROM all_rows
    WHERE match_date IS NOT NULL AND regexp_full_match(score, '[0-9]{1,3}:[0-9]{1,3}')
        AND home_team IN (SELECT team_name FROM teams) AND away_team IN (SELECT team_name FROM teams)
    QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY from_file, line_id) = 1
)
SELECT team_name,
    (SELECT coalesce(sum(split_part(score, ':', 1)::INT), 0)::BIGINT FROM loaded WHERE home_team = team_name)
        AS home_goals,
    (SELECT coalesce(sum(split_part(score, ':', 2)::INT), 0)::BIGINT FROM loaded WHERE away_team = team_name)
        AS away_goals,
    (SELECT count(*) FROM loaded WHERE home_team = team_name AND from_file) AS new_home_matches
FROM teams
