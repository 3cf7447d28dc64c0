WITH latest AS (
    SELECT * FROM reports WHERE known
    QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY line_id DESC) = 1
)
SELECT match_date, home_team, away_team, o.home_goals AS old_home_goals, o.away_goals AS old_away_goals,
    n.home_goals AS new_home_goals, n.away_goals AS new_away_goals, n.load_date AS corrected_on,
    sign(o.home_goals - o.away_goals) <> sign(n.home_goals - n.away_goals) AS outcome_changed
FROM played o JOIN latest n USING (match_date, home_team, away_team)
WHERE o.home_goals <> n.home_goals OR o.away_goals <> n.away_goals
