WITH shown AS (
    SELECT source_csv, is_latest, [
        'list_rank', if('system_name' IN present_columns, 'system_name', 'computer'), 'site', 'country', 'year_built',
        'processor', 'processor_generation', 'rmax', 'source_file', 'source_list', 'system_id', 'site_id',
        'market_segment', 'manufacturer', if('system_name' IN present_columns, 'computer', ''), 'processor_technology',
        'accelerator', 'accelerator_cores', 'interconnect_family', 'total_cores', 'power_kw'
    ] AS wanted, [name FOR name IN wanted IF name IN present_columns OR name LIKE 'source%'] AS header
    FROM ordered_editions
),
system_lines AS (
    SELECT source_csv, shown.is_latest, is_recent, row_id,
        array_to_string([coalesce(to_json(c) ->> name, '') FOR name IN header], '|') AS line
    FROM (SELECT * EXCLUDE (texts, numbers), source_csv AS source_file FROM cohort) c JOIN shown USING (source_csv)
    UNION ALL SELECT source_csv, is_latest, true, NULL, array_to_string(header, '|') FROM shown
),
lines(file_label, number, name, year, line) AS (
    SELECT 'cohort/' || source_csv, row_id, NULL, NULL, line FROM system_lines
    UNION ALL SELECT 'latest_systems', row_id, NULL, NULL, line FROM system_lines WHERE is_latest AND is_recent
    UNION ALL SELECT 'manifest', NULL, NULL, NULL, 'source_csv|amd_csv|amd_server_count'
    UNION ALL SELECT 'manifest', 0, source_csv, NULL,
        concat_ws('|', source_csv, regexp_replace(source_csv, '\.csv$', '') || '_amd.csv', count(row_id))
        FROM editions LEFT JOIN cohort USING (source_csv) GROUP BY source_csv
    UNION ALL SELECT 'edition_build_year_counts', NULL, NULL, NULL, 'source_csv|list_edition|build_year|server_count'
    UNION ALL SELECT 'edition_build_year_counts', list_edition, source_csv, build_year,
        concat_ws('|', source_csv, list_edition, build_year, count(*))
        FROM cohort WHERE is_recent GROUP BY source_csv, list_edition, build_year
    UNION ALL SELECT 'edition_transitions', NULL, NULL, NULL,
        'previous_source_csv|current_source_csv|build_year|previous_count|current_count|added|dropped|net_change'
    UNION ALL SELECT 'edition_transitions', seq, NULL, build_year, concat_ws('|', t.previous_source_csv,
            current_source_csv, build_year, previous_count, current_count, added, dropped, net_change)
        FROM transitions t JOIN ordered_editions ON source_csv = current_source_csv WHERE t.state = 'loaded'
)
SELECT file_label, row_number() OVER (PARTITION BY file_label ORDER BY number NULLS FIRST, name, year) - 1 AS record_no,
    line AS record_text
FROM lines
