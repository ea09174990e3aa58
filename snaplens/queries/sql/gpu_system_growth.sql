SELECT source_csv, list_edition, amd_gpu_count, lag(amd_gpu_count) OVER (ORDER BY seq) AS previous_count,
    CASE WHEN previous_count = 0 THEN CASE WHEN amd_gpu_count > 0 THEN 'new' END
         WHEN previous_count = amd_gpu_count THEN '0%'
         ELSE printf('%+.0f%%', (amd_gpu_count - previous_count) / previous_count * 100) END AS growth_label
FROM (SELECT source_csv, e.list_edition, e.seq,
          count(DISTINCT server_key) FILTER (gpu_column IS NOT NULL) AS amd_gpu_count
      FROM ordered_editions e LEFT JOIN keyed USING (source_csv) GROUP BY ALL)
