SELECT source_csv, list_edition, server_count, lag(server_count) OVER (ORDER BY seq) AS previous_count,
    CASE WHEN previous_count = 0 THEN CASE WHEN server_count > 0 THEN 'new' END
         WHEN previous_count = server_count THEN '0%'
         ELSE printf('%+.0f%%', (server_count - previous_count) / previous_count * 100) END AS growth_label
FROM (SELECT source_csv, e.list_edition, e.seq, count(row_id) AS server_count
      FROM ordered_editions e LEFT JOIN cohort USING (source_csv) GROUP BY ALL)
