SELECT source_csv, list_edition, family AS interconnect_family, count(*) AS server_count,
    count(*) FILTER (is_amd) AS amd_count, count(*) FILTER (is_amd AND is_recent) AS recent_amd_count
FROM systems WHERE 'interconnect_family' IN present_columns
GROUP BY ALL
