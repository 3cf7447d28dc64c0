WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY load_date, match_date, home_team_id, away_team_id) AS match_id
    FROM (
        SELECT * FROM reports WHERE known
        QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY load_date, line_id) = 1
    )
),
results AS (
    SELECT team_id, count(*) AS n, sum(scored) AS scored, sum(conceded) AS conceded, max(match_id) AS latest_match_id
    FROM (
        SELECT match_id, unnest([home_team_id, away_team_id]) AS team_id, unnest([home_goals, away_goals]) AS scored,
            unnest([away_goals, home_goals]) AS conceded
        FROM numbered
    )
    GROUP BY team_id
),
squads AS (
    SELECT team_id, count(*) FILTER (valid_to IS NULL) AS open_versions, count(*) AS all_versions,
        count(DISTINCT (player_name, pos_name)) AS fact_rows
    FROM player_versions WHERE schedule = 'each_delivery' GROUP BY team_id
)
SELECT team_id, team_name, stadium_name, coalesce(n, 0) AS matches, coalesce(scored, 0)::BIGINT AS goals_for,
    coalesce(conceded, 0)::BIGINT AS goals_against, latest_match_id, coalesce(open_versions, 0) AS current_players,
    coalesce(all_versions, 0) AS player_versions, coalesce(fact_rows, 0) AS player_fact_rows
FROM teams LEFT JOIN results USING (team_id) LEFT JOIN squads USING (team_id)
