SELECT * FROM csv_standings
