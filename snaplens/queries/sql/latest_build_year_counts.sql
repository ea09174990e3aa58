SELECT * FROM year_counts QUALIFY list_edition = max(list_edition) OVER (PARTITION BY population)
