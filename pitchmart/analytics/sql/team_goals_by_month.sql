SELECT team_name, month, sum(scored)::BIGINT AS goals, row_number() OVER (ORDER BY month, team_name) AS row_no
FROM (SELECT DISTINCT team_name, scored, match_date, month(match_date)::INT AS month FROM sides WHERE known)
GROUP BY team_name, month
