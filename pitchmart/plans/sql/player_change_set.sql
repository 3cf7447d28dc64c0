SELECT player_name,
    CASE
        WHEN o.team_id IS NULL THEN 'new'
        WHEN o.team_id <> n.team_id AND o.pos_name <> n.pos_name THEN 'both'
        WHEN o.team_id <> n.team_id THEN 'team'
        WHEN o.pos_name <> n.pos_name THEN 'position'
    END AS change_kind,
    o.team_id AS old_team_id, n.team_id AS new_team_id, o.pos_name AS old_pos_name, n.pos_name AS new_pos_name
FROM current_players n LEFT JOIN (SELECT * FROM qualified_by_run WHERE run_no = 2) o USING (player_name)
WHERE change_kind IS NOT NULL
