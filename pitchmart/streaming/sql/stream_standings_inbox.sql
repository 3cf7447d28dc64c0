SELECT team, load_date, pos, pld, w, d, l, gf, ga, gd, pts FROM csv_standings WHERE team IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team ORDER BY line_id DESC) = 1
