SELECT (row_number() OVER (
        ORDER BY goals - penalties DESC NULLS LAST, goals_per_appearance DESC NULLS LAST, player_name))::INT AS place,
    player_name, team_name, goals - penalties AS non_penalty_goals, goals_per_appearance
FROM current_players
QUALIFY place <= 10
