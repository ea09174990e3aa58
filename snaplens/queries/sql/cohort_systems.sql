SELECT row_id, source_csv AS source_file, source_list, server_key, build_year, processor_generation FROM cohort
