WITH filled AS (
    SELECT source_csv, count(*) AS filled_cells, sum(length(cell))::BIGINT AS char_count
    FROM listings UNPIVOT (cell FOR column_name IN (* EXCLUDE (row_id, source_csv, received_at)))
    JOIN editions USING (source_csv)
    WHERE cell <> '' AND column_name IN present_columns
    GROUP BY source_csv
)
SELECT source_csv, (SELECT count(*) FROM listings l WHERE l.source_csv = e.source_csv) AS row_count,
    coalesce(filled_cells, 0) AS filled_cells, coalesce(char_count, 0) AS char_count
FROM editions e LEFT JOIN filled USING (source_csv)
