SELECT source_csv, country_label AS country,
    (row_number() OVER (PARTITION BY source_csv, country_label ORDER BY rank_number NULLS LAST, row_id))::INT AS place,
    row_id, list_rank, system_name
FROM keyed WHERE is_amd
QUALIFY place <= 3
