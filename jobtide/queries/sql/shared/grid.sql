SELECT *, row_number() OVER (ORDER BY title_ord, city_ord) - 1 AS search_ord
FROM (SELECT *, unnest((SELECT list(t) FROM search_titles t), recursive := true) FROM search_cities)
