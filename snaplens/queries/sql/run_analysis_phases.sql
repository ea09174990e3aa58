WITH sizes AS (
    SELECT source_csv, count(*) AS cohort_count, count(*) FILTER (build_year BETWEEN 2019 AND 2024) AS recent_count
    FROM cohort GROUP BY source_csv
), gpus AS (
    SELECT source_csv, count(DISTINCT server_key) AS gpu_count FROM keyed
    WHERE gpu_column IS NOT NULL GROUP BY source_csv
), moves AS (
    SELECT current_source_csv AS source_csv,
        count(*) FILTER (NOT in_previous) AS added, count(*) FILTER (NOT in_current) AS dropped
    FROM paired_members WHERE state = 'loaded' AND build_year BETWEEN 2019 AND 2024 GROUP BY ALL
)
SELECT source_csv, list_edition, coalesce(cohort_count, 0) AS cohort_count, coalesce(recent_count, 0) AS recent_count,
    coalesce(gpu_count, 0) AS gpu_count,
    CASE WHEN seq > 1 THEN coalesce(added, 0) END AS added, CASE WHEN seq > 1 THEN coalesce(dropped, 0) END AS dropped
FROM ordered_editions
LEFT JOIN sizes USING (source_csv) LEFT JOIN gpus USING (source_csv) LEFT JOIN moves USING (source_csv)
