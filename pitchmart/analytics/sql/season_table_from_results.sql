WITH records AS (
    SELECT season, team_name, count(*) AS pld, count(*) FILTER (points = 3) AS w, count(*) FILTER (points = 1) AS d,
        count(*) FILTER (points = 0) AS l, sum(scored)::BIGINT AS gf, sum(conceded)::BIGINT AS ga
    FROM sides GROUP BY ALL
)
SELECT season, team_name,
    row_number() OVER (PARTITION BY season ORDER BY 3 * w + d DESC, gf - ga DESC, gf DESC, team_name) AS place,
    pld, w, d, l, gf, ga, gf - ga AS gd, 3 * w + d AS pts
FROM records
