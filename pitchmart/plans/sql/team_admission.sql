WITH admission_runs(run_no, saw_before, sees_through) AS (
    VALUES (1, NULL, DATE '2025-09-30'), (2, DATE '2025-09-30', DATE '2026-01-31'), (3, DATE '2026-01-31', DATE 'infinity')
),
listed AS (
    SELECT run_no, team AS team_name, pos AS stadium_id, line_id
    FROM admission_runs JOIN standings ON load_date <= sees_through WHERE team IS NOT NULL
),
by_position AS (
    SELECT run_no, team_name, stadium_id, stadium_id AS own_id FROM (
        SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY run_no, team_name ORDER BY line_id) = 1
    ) SEMI JOIN stadiums USING (stadium_id)
    QUALIFY row_number() OVER (PARTITION BY run_no, stadium_id ORDER BY line_id) = 1
),
sharing AS (
    SELECT run_no, team_name, stadium_id, NULL::BIGINT AS own_id
    FROM listed SEMI JOIN stadiums USING (stadium_id) ANTI JOIN team_aliases ON sent_name = listed.team_name
    QUALIFY row_number() OVER (PARTITION BY run_no, team_name ORDER BY line_id) = 1
),
after_1 AS (SELECT * FROM by_position WHERE run_no = 1),
within_2 AS (
    SELECT * FROM after_1 UNION ALL
    SELECT * FROM by_position ANTI JOIN after_1 a USING (team_name) ANTI JOIN after_1 b USING (own_id) WHERE run_no = 2
),
after_2 AS (
    SELECT * FROM within_2 UNION ALL SELECT * FROM sharing ANTI JOIN within_2 USING (team_name) WHERE run_no = 2
),
within_3 AS (
    SELECT * FROM after_2 UNION ALL
    SELECT * FROM by_position ANTI JOIN after_2 a USING (team_name) ANTI JOIN after_2 b USING (own_id) WHERE run_no = 3
),
after_3 AS (
    SELECT * FROM within_3 UNION ALL SELECT * FROM sharing ANTI JOIN within_3 USING (team_name) WHERE run_no = 3
),
final_matches AS (
    SELECT home_team, away_team, min(load_date) AS first_seen FROM reports
    WHERE home_team IN (SELECT team_name FROM after_3) AND away_team IN (SELECT team_name FROM after_3)
    GROUP BY match_date, home_team, away_team
)
SELECT coalesce(own_id, (SELECT max(s.stadium_id) FROM stadiums s)
        + row_number() OVER (PARTITION BY own_id IS NULL ORDER BY run_no, team_name)) AS team_id,
    team_name, stadium_id, run_no,
    (SELECT count(*) FROM final_matches WHERE home_team = team_name) AS home_matches,
    (SELECT count(*) FROM final_matches WHERE away_team = team_name) AS away_matches,
    (SELECT count(*) FROM final_matches WHERE team_name IN (home_team, away_team) AND first_seen <= saw_before)
        AS waiting_matches
FROM after_3 JOIN admission_runs USING (run_no)
