-- Spell each team's results as one word and measure the longest stretch of a letter.
WITH words AS (
    SELECT team_name, count(*) AS matches,
        string_agg(points::TEXT, '' ORDER BY match_date, opponent, at_home DESC) AS results,
        string_agg(sign(scored)::TEXT, '' ORDER BY match_date, opponent, at_home DESC) AS scoring
    FROM sides GROUP BY team_name
)
SELECT team_name, matches,
    list_max([len(run) FOR run IN regexp_split_to_array(results, '[01]')]) AS longest_winning,
    list_max([len(run) FOR run IN string_split(results, '0')]) AS longest_unbeaten,
    list_max([len(run) FOR run IN regexp_split_to_array(results, '[13]')]) AS longest_losing,
    list_max([len(run) FOR run IN string_split(scoring, '1')]) AS longest_scoreless
FROM words
