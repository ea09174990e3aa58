SELECT server_key, row_id, list_rank, system_name, site, country, build_year, processor, processor_generation, rmax,
    source_csv AS source_file, source_list,
    (SELECT string_agg(DISTINCT build_year, '_' ORDER BY build_year DESC) FROM cohort WHERE is_recent) AS window_label
FROM cohort WHERE is_latest AND is_recent
