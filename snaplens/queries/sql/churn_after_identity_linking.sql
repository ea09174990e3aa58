WITH listed AS (
    SELECT DISTINCT step, kind, member
    FROM (SELECT step, i.system_id, identity_id
          FROM keyed JOIN perf_editions USING (source_csv) JOIN identities i ON i.system_id = clean_system_id)
    UNPIVOT (member FOR kind IN (system_id, identity_id))
), moves AS (
    SELECT step, kind, p.member IS NULL AS is_added, c.member IS NULL AS is_dropped
    FROM (SELECT * REPLACE (step + 1 AS step) FROM listed) p FULL JOIN listed c USING (step, kind, member)
)
SELECT previous_csv AS previous_source_csv, source_csv AS current_source_csv,
    count(*) FILTER (kind = 'system_id' AND is_added) AS added_ids,
    count(*) FILTER (kind = 'system_id' AND is_dropped) AS dropped_ids,
    count(*) FILTER (kind = 'identity_id' AND is_added) AS added_identities,
    count(*) FILTER (kind = 'identity_id' AND is_dropped) AS dropped_identities
FROM perf_editions LEFT JOIN moves USING (step) WHERE step > 1
GROUP BY ALL
