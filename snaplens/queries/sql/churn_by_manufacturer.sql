SELECT e.previous_csv AS previous_source_csv, e.source_csv AS current_source_csv, manufacturer_group,
    count(p.row_id) AS previous_count, count(c.row_id) AS current_count,
    count(*) - count(p.row_id) AS added, count(*) - count(c.row_id) AS dropped,
    (count(*) - count(c.row_id)) / nullif(count(p.row_id), 0) AS churn_rate
FROM (SELECT * REPLACE (step + 1 AS step) FROM perf_systems) p
FULL JOIN perf_systems c USING (step, server_key, manufacturer_group)
JOIN perf_editions e USING (step)
WHERE step > 1
GROUP BY ALL
