SELECT source_csv, server_key, row_id, system_name, year_built, processor_generation, copies, conflicting
FROM systems JOIN (
    SELECT source_csv, server_key, count(*) AS copies,
        count(DISTINCT [processor_generation, year_built, accelerator, country]) > 1 AS conflicting
    FROM keyed GROUP BY ALL
) USING (source_csv, server_key)
