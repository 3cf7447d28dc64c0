WITH staged(feed, load_date, line_id, load_key, content) AS (
    SELECT 'match_results', load_date, line_id, [match_date::TEXT, home_team, score, away_team], ['']
    FROM match_results
    UNION ALL
    SELECT 'player_stats', load_date, line_id, [team, jersey_no::TEXT, player],
        [pos_name, [appearances, substitutions, goals, penalties, yellow_cards + 0, red_cards + 0]::TEXT]
    FROM player_stats
    UNION ALL
    SELECT 'standings', load_date, line_id, [team], [[pos, pld, w, d, l, gf, ga, gd, pts]::TEXT] FROM standings
),
daily AS (
    SELECT feed, load_date, load_key, count(*) AS lines, arg_max(content, line_id) AS content FROM staged GROUP BY ALL
),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY feed, load_key ORDER BY load_date) AS earlier FROM daily
)
SELECT feed, load_date, sum(lines)::BIGINT AS staged_rows, count(*) FILTER (earlier IS NULL) AS inserted,
    count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM content) AS updated,
    count(*) FILTER (earlier IS NOT DISTINCT FROM content) AS unchanged, sum(lines - 1)::BIGINT AS repeated
FROM compared GROUP BY feed, load_date
