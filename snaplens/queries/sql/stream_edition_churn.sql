WITH moves AS (
    SELECT seq, p.row_id IS NOT NULL AS in_previous, c.row_id IS NOT NULL AS in_current
    FROM (SELECT * REPLACE (seq + 1 AS seq) FROM cohort) p FULL JOIN cohort c USING (seq, server_key)
)
SELECT previous_source_csv, source_csv AS current_source_csv, count(*) FILTER (in_previous AND in_current) AS retained,
    count(*) FILTER (NOT in_previous) AS added, count(*) FILTER (NOT in_current) AS dropped
FROM ordered_editions LEFT JOIN moves USING (seq) WHERE seq > 1
GROUP BY ALL
