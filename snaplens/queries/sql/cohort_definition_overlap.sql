SELECT source_csv, is_amd AS by_generation, by_technology,
    'accelerator' IN present_columns AND accelerator_vendor = 'AMD' AS by_accelerator, count(*) AS listing_count
FROM labelled GROUP BY ALL
