SELECT * FROM csv_players
