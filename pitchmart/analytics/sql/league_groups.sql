WITH RECURSIVE links AS (
    SELECT season, team_name, opponent FROM sides GROUP BY ALL HAVING count(DISTINCT at_home) = 2
),
reached(season, team_name, origin) AS (
    SELECT DISTINCT season, team_name, team_name FROM sides
    UNION
    SELECT season, opponent, origin FROM reached JOIN links USING (season, team_name) WHERE origin < opponent
)
SELECT *, count(*) OVER (PARTITION BY season, group_name) AS group_size
FROM (SELECT season, team_name, min(origin) AS group_name FROM reached GROUP BY ALL)
