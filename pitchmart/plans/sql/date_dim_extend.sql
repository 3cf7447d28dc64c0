SELECT match_date AS date_id, year(match_date)::INT AS year, month(match_date)::INT AS month,
    day(match_date)::INT AS day, min(load_date) AS added_on
FROM match_results WHERE match_date IS NOT NULL GROUP BY match_date
