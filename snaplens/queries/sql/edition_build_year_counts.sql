SELECT source_csv, list_edition, build_year, count(*) AS server_count FROM cohort WHERE is_recent GROUP BY ALL
