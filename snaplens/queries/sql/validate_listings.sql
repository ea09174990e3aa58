SELECT row_id, problem, source_csv
FROM (
    SELECT row_id, source_csv,
        'system_id' IN present_columns AND texts['system_id'] IS NULL AS no_id,
        texts['year_built'] IS NOT NULL AND build_year IS NULL AS bad_year,
        list_edition > 0 AND build_year > list_edition // 100 AS future_year,
        texts['list_rank'] IS NOT NULL AND (rank_number >= 1 AND rank_number % 1 = 0) IS NOT TRUE AS bad_rank,
        texts['rmax'] IS NOT NULL AND speed IS NULL AS bad_rmax,
        row_id > min(row_id) OVER (PARTITION BY source_csv, server_key) AS repeated_key
    FROM keyed
) UNPIVOT (fails FOR problem IN (no_id, bad_year, future_year, bad_rank, bad_rmax, repeated_key))
WHERE fails
