SELECT server_key, arg_min(source_csv, step) AS first_csv, arg_max(source_csv, step) AS last_csv,
    count(*)::INT AS edition_count, arg_max(system_name, step) AS system_name, arg_max(site, step) AS site,
    arg_max(country, step) AS country, arg_max(processor_generation, step) AS processor_generation,
    arg_max(rmax, step) AS rmax
FROM perf_systems GROUP BY server_key
