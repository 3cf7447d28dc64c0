WITH keyed(feed, load_date, load_key) AS (
    SELECT 'match_results', load_date, [match_date::TEXT, home_team, score, away_team]
    FROM (SELECT * REPLACE (DATE '-infinity' AS load_date) FROM match_results
        UNION ALL BY NAME SELECT * FROM csv_matches SEMI JOIN accepted_lines USING (line_id))
    UNION ALL
    SELECT 'player_stats', load_date, [team, jersey_no::TEXT, player]
    FROM (SELECT * REPLACE (DATE '-infinity' AS load_date) FROM player_stats
        UNION ALL BY NAME SELECT * FROM csv_players SEMI JOIN accepted_lines USING (line_id))
    UNION ALL
    SELECT 'standings', load_date, [team]
    FROM (SELECT * REPLACE (DATE '-infinity' AS load_date) FROM standings
        UNION ALL BY NAME SELECT * FROM csv_standings SEMI JOIN accepted_lines USING (line_id))
),
landed AS (SELECT feed, min(load_date) AS landed_on FROM keyed GROUP BY feed, load_key)
SELECT load_date, feed,
    (SELECT count(DISTINCT sender) FROM judged_lines j
        WHERE j.feed = d.feed AND j.load_date = d.load_date AND reason IS NOT NULL) AS files_refused,
    (SELECT count(*) FROM keyed k WHERE k.feed = d.feed AND k.load_date = d.load_date) AS staged_rows,
    (SELECT count(*) FROM landed l WHERE l.feed = d.feed AND landed_on = d.load_date) AS inserted_rows,
    (SELECT count(*) FROM landed l WHERE l.feed = d.feed AND landed_on <= d.load_date) AS landed_rows
FROM (SELECT DISTINCT load_date, feed FROM feed_lines SEMI JOIN feed_layouts USING (feed)) d
