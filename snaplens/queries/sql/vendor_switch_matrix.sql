WITH leaders AS (
    SELECT source_csv, step, clean_site_id, cpu_vendor FROM perf_systems WHERE clean_site_id IS NOT NULL
    GROUP BY source_csv, step, clean_site_id, cpu_vendor
    QUALIFY row_number() OVER (PARTITION BY step, clean_site_id ORDER BY count(*) DESC, cpu_vendor) = 1
)
SELECT p.source_csv AS previous_source_csv, c.source_csv AS current_source_csv,
    p.cpu_vendor AS from_vendor, c.cpu_vendor AS to_vendor, count(*) AS site_count
FROM leaders p JOIN leaders c ON c.step = p.step + 1 AND c.clean_site_id = p.clean_site_id
GROUP BY ALL
