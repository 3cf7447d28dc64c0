SELECT * FROM team_suggestions
