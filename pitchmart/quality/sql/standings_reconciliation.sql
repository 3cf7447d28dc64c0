WITH latest AS (
    SELECT * FROM standings WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY line_id DESC) = 1
),
compared AS (
    SELECT team AS team_name, t.load_date, pld AS stated_pld, gf AS stated_gf, ga AS stated_ga, pts AS stated_pts,
        count(scored) AS counted_pld, coalesce(sum(scored), 0)::BIGINT AS counted_gf,
        coalesce(sum(conceded), 0)::BIGINT AS counted_ga, coalesce(sum(points), 0)::BIGINT AS counted_pts
    FROM latest t
    LEFT JOIN sides s ON s.team_name = team AND match_date < t.load_date
        AND season = year(t.load_date) - (month(t.load_date) < 8)::INT
    GROUP BY ALL
)
SELECT *, coalesce(stated_pld = counted_pld AND stated_gf = counted_gf AND stated_ga = counted_ga
    AND stated_pts = counted_pts, false) AS agrees
FROM compared
