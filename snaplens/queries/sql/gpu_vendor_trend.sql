SELECT source_csv, list_edition, gpu_vendor, count(row_id) AS server_count
FROM (SELECT *, unnest(['AMD', 'Intel', 'NVIDIA', 'Other']) AS gpu_vendor FROM ordered_editions)
LEFT JOIN (FROM systems WHERE 'accelerator' IN present_columns) USING (source_csv, list_edition, gpu_vendor)
GROUP BY ALL
