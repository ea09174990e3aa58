WITH listed AS (
    SELECT step, server_key, bool_or(is_amd) AS is_member, min(step) OVER (PARTITION BY server_key) AS first_step
    FROM keyed JOIN perf_editions USING (source_csv) GROUP BY step, server_key
)
SELECT previous_csv AS previous_source_csv, source_csv AS current_source_csv,
    CASE WHEN c.is_member AND p.is_member IS NOT NULL THEN 'switched_in'
         WHEN c.is_member AND c.first_step < step THEN 'returned'
         WHEN c.is_member THEN 'new'
         WHEN c.is_member IS NOT NULL THEN 'switched_out'
         ELSE 'left_list' END AS reason,
    count(*) AS server_count
FROM (SELECT * REPLACE (step + 1 AS step) FROM listed) p
FULL JOIN listed c USING (step, server_key)
JOIN perf_editions USING (step)
WHERE step > 1 AND coalesce(p.is_member, false) <> coalesce(c.is_member, false)
GROUP BY ALL
