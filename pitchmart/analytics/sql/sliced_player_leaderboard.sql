SELECT slice_id, pos_name,
    (row_number() OVER (PARTITION BY slice_id, pos_name ORDER BY goals DESC NULLS LAST,
        goals_per_appearance DESC NULLS LAST, penalties NULLS FIRST, penalties_ratio NULLS FIRST, player_name))::INT
        AS place,
    player_name, team_name, goals, goals_per_appearance
FROM dashboard_slices
JOIN current_players ON (coalesce(len(team_names), 0) = 0 OR list_contains(team_names, team_name))
    AND (coalesce(len(stadium_names), 0) = 0 OR list_contains(stadium_names, stadium_name))
QUALIFY place <= 3
