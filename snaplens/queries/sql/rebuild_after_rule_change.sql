WITH kept AS (
    SELECT source_csv, server_key, min(row_id) FILTER (is_amd) AS old_row,
        min(row_id) FILTER ('processor_generation' IN with_amd_text) AS new_row
    FROM keyed GROUP BY ALL
)
SELECT source_csv, list_edition, count(old_row) AS old_count, count(new_row) AS new_count,
    count(new_row) FILTER (old_row IS NULL) AS gained, count(*) FILTER (old_row <> new_row) AS row_swapped
FROM ordered_editions LEFT JOIN kept USING (source_csv)
GROUP BY ALL
