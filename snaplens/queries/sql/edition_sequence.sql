SELECT source_csv, e.list_edition, e.seq AS edition_seq, e.previous_source_csv, e.short_label, e.source_list,
    count(row_id) AS row_count, count(DISTINCT server_key) AS system_count
FROM ordered_editions e LEFT JOIN keyed USING (source_csv)
GROUP BY ALL
