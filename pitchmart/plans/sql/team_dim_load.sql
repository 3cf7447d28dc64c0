SELECT team_name, pos,
    CASE
        WHEN pos IS NULL THEN 'no_pos'
        WHEN line_id > min(line_id) OVER (PARTITION BY pos) THEN 'pos_taken'
        WHEN team_id IS NULL THEN 'no_stadium'
        ELSE 'loaded'
    END AS outcome,
    team_id, team_id AS stadium_id, stadium_name
FROM first_entries LEFT JOIN teams USING (team_name)
