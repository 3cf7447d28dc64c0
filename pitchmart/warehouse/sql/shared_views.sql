-- The warehouse's rules as views that every SQL definition may use.
WITH
first_entries AS (
    SELECT team AS team_name, pos, line_id FROM standings WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY line_id) = 1
),
teams AS (
    SELECT pos AS team_id, team_name, stadium_name
    FROM first_entries JOIN stadiums ON stadium_id = pos
    QUALIFY row_number() OVER (PARTITION BY pos ORDER BY line_id) = 1
),

-- Result rows with a date, two names and a proper score; the team ids are null for unknown names.
reports AS (
    SELECT DISTINCT r.*, h.team_id AS home_team_id, a.team_id AS away_team_id, h.stadium_name,
        h.team_id IS NOT NULL AND a.team_id IS NOT NULL AS known,
        TRY_CAST(split_part(score, ':', 1) AS INT) AS home_goals,
        TRY_CAST(split_part(score, ':', 2) AS INT) AS away_goals,
        (year(match_date) - (month(match_date) < 8)::INT)::INT AS season,
        date_trunc('month', match_date)::DATE AS month_start
    FROM match_results r
    LEFT JOIN teams h ON h.team_name = home_team
    LEFT JOIN teams a ON a.team_name = away_team
    WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
        AND regexp_full_match(score, '[0-9]{1,3}:[0-9]{1,3}')
),
played AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY line_id) = 1
),
sides AS (
    SELECT *, true AS at_home, home_team AS team_name, away_team AS opponent,
        home_goals AS scored, away_goals AS conceded,
        CASE sign(home_goals - away_goals) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS points
    FROM played
    UNION ALL
    SELECT *, false, away_team, home_team, away_goals, home_goals,
        CASE sign(away_goals - home_goals) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END
    FROM played
),

-- DuckDB's levenshtein counts bytes, so the characters of each pair are first mapped to one byte each.
unknown_names AS (
    SELECT unknown_name, count(*) AS occurrences, lower(trim(unknown_name, ' ')) AS probe
    FROM (SELECT unnest([home_team, away_team]) AS unknown_name FROM match_results)
    ANTI JOIN teams ON team_name = unknown_name
    WHERE unknown_name IS NOT NULL GROUP BY unknown_name
),
name_pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(probe || candidate, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM unknown_names JOIN (SELECT team_name, lower(trim(team_name, ' ')) AS candidate FROM teams)
        ON length(candidate) BETWEEN length(probe) - 2 AND length(probe) + 2
),
nearest_teams AS (
    SELECT unknown_name, team_name AS suggested_team,
        levenshtein(translate(probe, letters, bytes), translate(candidate, letters, bytes))::INT AS distance
    FROM name_pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY unknown_name ORDER BY distance, team_name) = 1
),
team_suggestions AS (
    SELECT unknown_name, occurrences, suggested_team, distance
    FROM unknown_names LEFT JOIN nearest_teams USING (unknown_name)
),

landed_players AS (
    SELECT * FROM player_stats
    QUALIFY row_number() OVER (PARTITION BY team, jersey_no, player ORDER BY line_id DESC) = 1
),

-- Two schedules of runs: the quarter ends of the trial loads, and one run after every player delivery.
runs(schedule, run_no, run_date, sees_through) AS (
    VALUES ('quarterly', 1, DATE '2025-10-31', DATE '2025-10-31'),
        ('quarterly', 2, DATE '2026-01-31', DATE '2026-01-31'),
        ('quarterly', 3, DATE '2026-04-30', DATE 'infinity')
    UNION ALL
    SELECT DISTINCT 'each_delivery', NULL::INT, load_date, load_date FROM player_stats
),
landed_by_run AS (
    SELECT * FROM runs JOIN player_stats ON load_date <= sees_through
    QUALIFY row_number() OVER (PARTITION BY schedule, run_date, team, jersey_no, player ORDER BY line_id DESC) = 1
),
totals_by_run AS (
    SELECT schedule, run_no, run_date, player AS player_name, team AS team_name, pos_name, jersey_no,
        sum(appearances) OVER person AS total_appearances,
        sum(goals) OVER person AS total_goals,
        sum(penalties) OVER person AS total_penalties
    FROM landed_by_run WHERE player IS NOT NULL
    WINDOW person AS (PARTITION BY schedule, run_date, player)
    QUALIFY row_number() OVER (
        person ORDER BY appearances DESC NULLS LAST, team NULLS LAST, pos_name NULLS LAST, jersey_no NULLS LAST) = 1
),
-- Ratios are taken half-up in whole numbers, because dividing doubles would misplace ties.
profiles_by_run AS (
    SELECT *, total_appearances::BIGINT AS appearances, total_goals::BIGINT AS goals,
        total_penalties::BIGINT AS penalties,
        TRY_CAST(CASE WHEN total_appearances = 0 THEN 0 ELSE sign(total_goals * total_appearances)
            * ((abs(total_goals) * 20000 + abs(total_appearances)) // (2 * abs(total_appearances)))
            END::DECIMAL(30, 0) * 0.0001 AS DECIMAL(10, 4)) AS goals_per_appearance,
        TRY_CAST(CASE WHEN total_goals = 0 THEN 0 ELSE sign(total_penalties * total_goals)
            * ((abs(total_penalties) * 20000 + abs(total_goals)) // (2 * abs(total_goals)))
            END::DECIMAL(30, 0) * 0.0001 AS DECIMAL(10, 4)) AS penalties_ratio
    FROM totals_by_run
),
qualified_by_run AS (
    SELECT * FROM profiles_by_run JOIN teams USING (team_name) WHERE pos_name IS NOT NULL
),
current_players AS (
    SELECT * FROM qualified_by_run WHERE run_no = 3
),
player_moves AS (
    SELECT *, min(run_date) OVER career AS joined_on, lag(team_id) OVER career AS prev_team_id,
        lag(team_name) OVER career AS prev_team_name, lag(pos_name) OVER career AS prev_pos_name
    FROM qualified_by_run
    WINDOW career AS (PARTITION BY schedule, player_name ORDER BY run_date)
    QUALIFY team_id IS DISTINCT FROM prev_team_id OR pos_name IS DISTINCT FROM prev_pos_name
),
player_versions AS (
    SELECT *, dense_rank() OVER (PARTITION BY schedule ORDER BY joined_on, player_name) AS player_id,
        (row_number() OVER career)::INT AS version, lead(run_date) OVER career AS valid_to
    FROM player_moves
    WINDOW career AS (PARTITION BY schedule, player_name ORDER BY run_date)
),
-- Each match as the first quarterly run that sees it loads it.
quarterly_matches AS (
    SELECT * FROM reports JOIN runs ON schedule = 'quarterly' AND load_date <= sees_through WHERE known
    QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY run_no, line_id) = 1
),

feed_layouts(feed, names, kinds) AS (
    VALUES ('match_results', ['match_date', 'home_team', 'score', 'away_team'], ['date', 'text', 'text', 'text']),
        ('player_stats',
            ['team', 'jersey_no', 'player', 'pos_name', 'appearances', 'substitutions', 'goals', 'penalties',
                'yellow_cards', 'red_cards'],
            ['text', 'int', 'text', 'text', 'int', 'int', 'int', 'int', 'double', 'double']),
        ('standings', ['pos', 'team', 'pld', 'w', 'd', 'l', 'gf', 'ga', 'gd', 'pts'],
            ['bigint', 'text', 'int', 'int', 'int', 'int', 'int', 'int', 'int', 'int'])
),
data_lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields
    FROM feed_lines JOIN feed_layouts USING (feed)
    WHERE line_no <> 1 AND regexp_replace(line_text, '\r$', '') <> ''
),
line_fields AS (
    SELECT *, CASE
        WHEN field = '' OR kind = 'text' THEN true
        WHEN kind = 'date' THEN regexp_full_match(field, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
            AND field NOT LIKE '%0000' AND try_strptime(field, '%d-%b-%Y') IS NOT NULL
        WHEN kind = 'int' THEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS INT) IS NOT NULL
        WHEN kind = 'bigint' THEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')
    END AS fits
    FROM (
        SELECT line_id, feed, unnest(fields) AS field, unnest(names) AS column_name, unnest(kinds) AS kind,
            generate_subscripts(fields, 1) AS place
        FROM data_lines WHERE len(fields) = len(names)
    )
),
judged_lines AS (
    SELECT l.*, [nullif(field, '') FOR field IN fields] AS cells, misfit AS column_name,
        CASE WHEN len(fields) <> len(names) THEN 'field_count' WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM data_lines l
    LEFT JOIN (SELECT line_id, arg_min(column_name, place) AS misfit FROM line_fields WHERE NOT fits GROUP BY line_id)
        USING (line_id)
),
accepted_lines AS (
    SELECT line_id FROM judged_lines QUALIFY count(reason) OVER (PARTITION BY load_date, feed, sender) = 0
),
csv_matches AS (
    SELECT line_id, load_date, try_strptime(cells[1], '%d-%b-%Y')::DATE AS match_date, cells[2] AS home_team,
        cells[3] AS score, cells[4] AS away_team
    FROM judged_lines WHERE feed = 'match_results' AND reason IS NULL
),
csv_players AS (
    SELECT line_id, load_date, cells[1] AS team, TRY_CAST(cells[2] AS INT) AS jersey_no, cells[3] AS player,
        cells[4] AS pos_name, TRY_CAST(cells[5] AS INT) AS appearances, TRY_CAST(cells[6] AS INT) AS substitutions,
        TRY_CAST(cells[7] AS INT) AS goals, TRY_CAST(cells[8] AS INT) AS penalties,
        TRY_CAST(cells[9] AS DOUBLE) AS yellow_cards, TRY_CAST(cells[10] AS DOUBLE) AS red_cards
    FROM judged_lines WHERE feed = 'player_stats' AND reason IS NULL
),
csv_standings AS (
    SELECT line_id, load_date, TRY_CAST(cells[1] AS BIGINT) AS pos, cells[2] AS team,
        TRY_CAST(cells[3] AS INT) AS pld, TRY_CAST(cells[4] AS INT) AS w, TRY_CAST(cells[5] AS INT) AS d,
        TRY_CAST(cells[6] AS INT) AS l, TRY_CAST(cells[7] AS INT) AS gf, TRY_CAST(cells[8] AS INT) AS ga,
        TRY_CAST(cells[9] AS INT) AS gd, TRY_CAST(cells[10] AS INT) AS pts
    FROM judged_lines WHERE feed = 'standings' AND reason IS NULL
)
