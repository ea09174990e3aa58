WITH named AS (
    SELECT *, CASE WHEN 'system_id' IN present_columns AND NOT regexp_full_match(system_id, '[\pZ\t-\r\x85]*')
                   THEN clean_system_id END AS id
    FROM all_rows WHERE state = 'loaded'
),
by_column AS (
    SELECT row_id, source_csv, seq, id, column_name, cell, column_name IN present_columns AS is_present
    FROM named UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        system_name, site, site_id, country, market_segment, manufacturer, year_built, computer, processor,
        processor_generation, processor_technology, accelerator, accelerator_cores, interconnect_family, total_cores,
        rmax, power_kw))
)
SELECT own.row_id, own.column_name, own.source_csv, donor.source_csv AS donor_csv, donor.cell
FROM by_column own LEFT JOIN (FROM by_column WHERE is_present) donor USING (id, column_name)
WHERE NOT own.is_present
QUALIFY row_number() OVER (
    PARTITION BY own.row_id, own.column_name ORDER BY donor.seq > own.seq, abs(donor.seq - own.seq), donor.row_id) = 1
