WITH leavers AS (
    FROM perf_systems p WHERE step < last_step
      AND NOT EXISTS (FROM perf_systems c WHERE c.step = p.step + 1 AND c.server_key = p.server_key)
), newcomers AS (
    FROM perf_systems c WHERE NOT EXISTS (FROM perf_systems p WHERE c.step = p.step + 1 AND c.server_key = p.server_key)
)
SELECT l.source_csv AS previous_source_csv, l.next_csv AS current_source_csv, l.server_key,
    l.rmax_number AS leaver_rmax, n.server_key AS replacement_key, n.rmax_number AS replacement_rmax
FROM leavers l
LEFT JOIN newcomers n ON n.step = l.step + 1 AND n.clean_site_id = l.clean_site_id AND n.rmax_number >= l.rmax_number
QUALIFY row_number() OVER (PARTITION BY l.row_id ORDER BY n.rmax_number, n.row_id) = 1
