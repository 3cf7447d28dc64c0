WITH first_lines AS (
    SELECT * FROM csv_standings SEMI JOIN accepted_lines USING (line_id) WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY load_date, line_id) = 1
),
csv_teams AS (
    SELECT pos AS team_id, team FROM first_lines JOIN stadiums ON stadium_id = pos
    QUALIFY row_number() OVER (PARTITION BY pos ORDER BY load_date, line_id) = 1
),
landed AS (
    SELECT * FROM (SELECT *, unnest(['insert_only', 'upsert']) AS load_mode FROM csv_players)
    SEMI JOIN accepted_lines USING (line_id)
    WINDOW same_key AS (PARTITION BY load_mode, team, jersey_no, player)
    QUALIFY row_number() OVER (same_key ORDER BY load_date, line_id)
        = if(load_mode = 'upsert', count(*) OVER same_key, 1)
),
top_rows AS (
    SELECT *, sum(appearances) OVER person AS total_appearances, sum(goals) OVER person AS total_goals
    FROM landed WHERE player IS NOT NULL
    WINDOW person AS (PARTITION BY load_mode, player)
    QUALIFY row_number() OVER (person ORDER BY appearances DESC NULLS LAST, team NULLS LAST, pos_name NULLS LAST) = 1
)
SELECT load_mode, player AS player_name, row_number() OVER (PARTITION BY load_mode ORDER BY player) AS player_id,
    team_id, pos_name, total_appearances::BIGINT AS appearances, total_goals::BIGINT AS goals
FROM top_rows JOIN csv_teams USING (team) WHERE pos_name IS NOT NULL
