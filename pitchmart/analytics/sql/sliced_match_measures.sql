SELECT slice_id, count(line_id) AS matches,
    coalesce(sum(m.home_goals), 0)::BIGINT AS home_goals, coalesce(sum(m.away_goals), 0)::BIGINT AS away_goals,
    count(*) FILTER (m.home_goals > m.away_goals) AS home_wins, count(*) FILTER (m.home_goals = m.away_goals) AS draws,
    count(*) FILTER (m.home_goals < m.away_goals) AS away_wins
FROM dashboard_slices
LEFT JOIN played m ON known
    AND (coalesce(len(team_names), 0) = 0 OR list_contains(team_names, home_team)
        OR list_contains(team_names, away_team))
    AND (coalesce(len(stadium_names), 0) = 0 OR list_contains(stadium_names, stadium_name))
GROUP BY slice_id
