SELECT pos_name,
    (row_number() OVER (PARTITION BY pos_name ORDER BY goals DESC NULLS LAST, goals_per_appearance DESC NULLS LAST,
        penalties NULLS FIRST, penalties_ratio NULLS FIRST, player_name))::INT AS place,
    player_name, team_name, goals, goals_per_appearance
FROM current_players
QUALIFY place <= 3
