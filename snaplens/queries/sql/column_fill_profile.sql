WITH names AS (
    SELECT *, unnest([
        'list_rank', 'system_id', 'system_name', 'site', 'site_id', 'country', 'market_segment', 'manufacturer',
        'year_built', 'computer', 'processor', 'processor_generation', 'processor_technology', 'accelerator',
        'accelerator_cores', 'interconnect_family', 'total_cores', 'rmax', 'power_kw']) AS column_name
    FROM editions
), unpivoted AS (
    FROM listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id, source_csv, received_at)))
)
SELECT source_csv, column_name, column_name IN present_columns AS is_present,
    count(row_id) AS row_count, count(row_id) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[\pZ\t-\r\x85]*')) AS blank_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length
FROM names LEFT JOIN unpivoted USING (source_csv, column_name)
GROUP BY ALL
