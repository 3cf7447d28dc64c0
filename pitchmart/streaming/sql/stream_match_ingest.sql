-- The replay delivers the lower half of the line ids first, and each batch numbers its own matches.
SELECT match_date AS date_id, home_team_id, away_team_id,
    row_number() OVER (ORDER BY
        line_id > (SELECT min(line_id) + (max(line_id)::HUGEINT - min(line_id)) // 2 FROM match_results),
        match_date, home_team_id, away_team_id) AS match_id,
    home_team_id AS stadium_id, home_goals, away_goals
FROM played WHERE known
