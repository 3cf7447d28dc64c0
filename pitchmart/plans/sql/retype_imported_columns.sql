SELECT feed, column_name, count(*) FILTER (field <> '' AND fits) AS converted_values,
    count(*) FILTER (field = '') AS null_values, count(*) FILTER (NOT fits) AS failed_values
FROM (SELECT feed, unnest(names) AS column_name, unnest(kinds) AS kind FROM feed_layouts)
LEFT JOIN line_fields USING (feed, column_name, kind)
WHERE kind <> 'text' AND column_name <> 'pos'
GROUP BY ALL
