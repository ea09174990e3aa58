SELECT population, source_csv, list_edition, accelerator_vendor, server_count, stack_offset,
    CASE WHEN server_count = 0 THEN '0%' ELSE printf('%.0f%%', server_count / total * 100) END AS share_label,
    CASE WHEN previous_count = 0 THEN CASE WHEN server_count > 0 THEN 'new' END
         WHEN previous_count = server_count THEN '0%'
         ELSE printf('%+.0f%%', (server_count - previous_count) / previous_count * 100) END AS growth_label
FROM (
    SELECT *,
        sum(server_count) OVER (PARTITION BY population, seq) AS total,
        lag(server_count) OVER (PARTITION BY population, accelerator_vendor ORDER BY seq) AS previous_count,
        (sum(server_count) OVER stacked - server_count)::BIGINT AS stack_offset
    FROM accelerator_counts WHERE accelerator_vendor <> 'none'
    WINDOW stacked AS (
        PARTITION BY population, seq ORDER BY list_position(['NVIDIA', 'AMD', 'Intel', 'other'], accelerator_vendor))
)
