WITH all_rows AS (
    SELECT *, if(load_date <= DATE '2026-01-31', 1, 2) AS arrived, NULL::DATE AS file_day FROM match_results
    UNION ALL BY NAME
    SELECT *, 3 AS arrived, load_date AS file_day FROM csv_matches SEMI JOIN accepted_lines USING (line_id)
),
stages(stage) AS (VALUES (1), (2), (3), (4)),
shown AS (
    SELECT * FROM stages JOIN all_rows ON arrived <= stage
    WHERE match_date IS NOT NULL AND regexp_full_match(score, '[0-9]{1,3}:[0-9]{1,3}')
        AND home_team IN (SELECT team_name FROM teams) AND away_team IN (SELECT team_name FROM teams)
    WINDOW same_match AS (PARTITION BY stage, match_date, home_team, away_team)
    QUALIFY 1 = if(stage < 4, row_number() OVER (same_match ORDER BY arrived, file_day, line_id),
        row_number() OVER (same_match ORDER BY file_day DESC NULLS LAST, line_id DESC))
),
shown_sides AS (
    SELECT stage, unnest([home_team, away_team]) AS team_name,
        unnest(string_split(score, ':'))::INT AS scored, unnest(list_reverse(string_split(score, ':')))::INT AS conceded
    FROM shown
)
SELECT stage, team_name, count(scored) AS matches, count(*) FILTER (scored > conceded) AS wins,
    coalesce(sum(scored), 0)::BIGINT AS goals_for, coalesce(sum(conceded), 0)::BIGINT AS goals_against
FROM (SELECT team_name, unnest([1, 2, 3, 4]) AS stage FROM teams) LEFT JOIN shown_sides USING (stage, team_name)
GROUP BY stage, team_name
