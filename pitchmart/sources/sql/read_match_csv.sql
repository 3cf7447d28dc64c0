SELECT * FROM csv_matches
