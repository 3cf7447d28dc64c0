WITH RECURSIVE links AS (
    SELECT season, team_name, opponent FROM sides GROUP BY ALL HAVING count(DISTINCT at_home) = 2
),
reached(season, team_name, origin) AS (
    SELECT DISTINCT season, team_name, team_name FROM sides
    UNION
    SELECT season, opponent, origin FROM reached JOIN links USING (season, team_name) WHERE origin < opponent
),
records AS (
    SELECT season, group_name, team_name, count(*) AS pld, count(*) FILTER (points = 3) AS w,
        count(*) FILTER (points = 1) AS d, count(*) FILTER (points = 0) AS l,
        sum(scored)::BIGINT AS gf, sum(conceded)::BIGINT AS ga
    FROM sides JOIN (SELECT season, team_name, min(origin) AS group_name FROM reached GROUP BY ALL)
        USING (season, team_name)
    GROUP BY ALL
)
SELECT season, group_name, team_name,
    row_number() OVER (PARTITION BY season, group_name ORDER BY 3 * w + d DESC, gf - ga DESC, gf DESC, team_name)
        AS place,
    pld, w, d, l, gf, ga, gf - ga AS gd, 3 * w + d AS pts
FROM records
