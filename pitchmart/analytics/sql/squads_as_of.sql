SELECT as_of, team_name, pos_name, count(*) AS players
FROM (
    SELECT * FROM (SELECT DISTINCT load_date AS as_of FROM standings)
    JOIN qualified_by_run ON schedule = 'each_delivery' AND run_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, player_name ORDER BY run_date DESC) = 1
)
GROUP BY ALL
