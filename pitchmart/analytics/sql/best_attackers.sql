SELECT player_name, goals, goals_per_appearance,
    row_number() OVER (ORDER BY goals DESC NULLS LAST, goals_per_appearance DESC NULLS LAST,
        penalties NULLS FIRST, penalties_ratio NULLS FIRST, player_name) AS place
FROM current_players
