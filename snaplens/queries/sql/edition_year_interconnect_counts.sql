SELECT source_csv, list_edition, build_year, family AS interconnect_family,
    build_year || ' | ' || family AS combo_label, count(*) AS server_count
FROM cohort WHERE is_recent AND 'interconnect_family' IN present_columns
GROUP BY ALL
