SELECT team_name AS team_a, opponent AS team_b, count(*) AS matches, count(*) FILTER (points = 3) AS a_wins,
    count(*) FILTER (points = 1) AS draws, count(*) FILTER (points = 0) AS b_wins,
    sum(scored)::BIGINT AS a_goals, sum(conceded)::BIGINT AS b_goals, max(match_date) AS latest_meeting
FROM sides WHERE team_name < opponent GROUP BY ALL
