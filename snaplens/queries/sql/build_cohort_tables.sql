SELECT source_csv, regexp_replace(source_csv, '\.csv$', '') || '_amd.csv' AS amd_csv,
    count(row_id) AS amd_server_count, (SELECT count(*) FROM cohort) AS total_count
FROM editions LEFT JOIN cohort USING (source_csv)
GROUP BY source_csv
