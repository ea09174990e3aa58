SELECT row_id, source_csv, server_key, build_year, is_recent, is_amd AS by_generation
FROM keyed
WHERE list_has_any(with_amd_text,
    ['accelerator', 'processor', 'processor_generation', 'computer', 'system_name', 'system_id', 'manufacturer',
     'processor_technology'])
