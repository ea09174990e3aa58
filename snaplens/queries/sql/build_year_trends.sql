SELECT population, source_csv, list_edition, build_year, coalesce(server_count, 0) AS server_count
FROM (SELECT DISTINCT population, source_csv, list_edition FROM year_counts)
JOIN (SELECT DISTINCT population, build_year FROM year_counts) USING (population)
LEFT JOIN year_counts USING (population, source_csv, list_edition, build_year)
