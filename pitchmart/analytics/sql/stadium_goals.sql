SELECT row_number() OVER (ORDER BY goals DESC, stadium_name NULLS FIRST) AS place, *
FROM (SELECT stadium_name, sum(home_goals + away_goals)::BIGINT AS goals FROM played WHERE known GROUP BY ALL)
