SELECT month_start, count(*) AS matches, count(*) FILTER (delay < 0) AS before_played,
    count(*) FILTER (delay IN (0, 1)) AS on_time, count(*) FILTER (delay BETWEEN 2 AND 7) AS within_week,
    count(*) FILTER (delay > 7) AS over_week, max(delay)::INT AS max_delay, max(load_date) AS complete_on
FROM (SELECT *, load_date - match_date AS delay FROM played)
GROUP BY month_start
