SELECT source_csv, list_edition, cpu_vendor AS processor_technology_vendor, count(row_id) AS server_count
FROM (SELECT *, unnest(['AMD', 'Intel', 'NVIDIA', 'ARM', 'Other']) AS cpu_vendor FROM ordered_editions)
LEFT JOIN systems USING (source_csv, list_edition, cpu_vendor)
GROUP BY ALL
