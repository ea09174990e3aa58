SELECT source_csv, grouping(country_label, s.cpu_vendor, s.accelerator_vendor)::INT AS rolled_up,
    coalesce(country_label, '*') AS country, coalesce(s.cpu_vendor, '*') AS cpu_vendor,
    coalesce(s.accelerator_vendor, '*') AS accelerator_vendor,
    count(*) AS server_count, coalesce(sum(speed), 0) AS total_rmax
FROM systems s
GROUP BY source_csv, CUBE (country_label, s.cpu_vendor, s.accelerator_vendor)
