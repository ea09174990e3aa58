SELECT source_csv, e.list_edition, e.action, count(row_id) AS row_count,
    count(DISTINCT server_key) FILTER (is_amd) AS amd_server_count
FROM all_editions e LEFT JOIN typed_rows USING (state, source_csv) WHERE state = 'merged'
GROUP BY ALL
