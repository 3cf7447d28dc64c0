SELECT DISTINCT * FROM (
    SELECT line_id, unnest(['played', 'goal_difference', 'points']) AS rule_name, load_date, team,
        unnest([pld, gd, pts])::BIGINT AS stated,
        unnest([w::BIGINT + d + l, gf::BIGINT - ga, 3 * w::BIGINT + d]) AS expected
    FROM standings
)
WHERE stated <> expected
