WITH spellings AS (
    SELECT team_name AS sent_name, team_name, false AS is_alias FROM teams
    UNION ALL
    SELECT sent_name, team_name, true FROM (
        SELECT * FROM team_aliases QUALIFY row_number() OVER (PARTITION BY sent_name ORDER BY alias_id DESC) = 1
    ) SEMI JOIN teams USING (team_name) WHERE sent_name NOT IN (SELECT team_name FROM teams)
),
repaired_matches AS (
    SELECT h.team_name AS host, home_goals AS scored, h.is_alias OR a.is_alias AS added
    FROM reports JOIN spellings h ON h.sent_name = home_team JOIN spellings a ON a.sent_name = away_team
    QUALIFY row_number() OVER (PARTITION BY match_date, h.team_name, a.team_name ORDER BY added, line_id) = 1
),
repaired_players AS (
    SELECT s.team_name AS club, is_alias AS added FROM profiles_by_run p JOIN spellings s ON sent_name = p.team_name
    WHERE run_no = 3 AND pos_name IS NOT NULL
)
SELECT team_name,
    (SELECT count(*) FROM repaired_matches WHERE host = team_name) AS home_matches,
    (SELECT coalesce(sum(scored), 0)::BIGINT FROM repaired_matches WHERE host = team_name) AS home_goals,
    (SELECT count(*) FROM repaired_players WHERE club = team_name) AS players,
    (SELECT count(*) FROM repaired_matches WHERE host = team_name AND added) AS added_home_matches,
    (SELECT count(*) FROM repaired_players WHERE club = team_name AND added) AS added_players
FROM teams
