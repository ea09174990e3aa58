SELECT previous_source_csv, current_source_csv, build_year, server_key,
    CASE WHEN in_current THEN 'added' ELSE 'dropped' END AS direction
FROM paired_members
WHERE state = 'loaded' AND build_year BETWEEN 2021 AND 2026 AND in_previous <> in_current
