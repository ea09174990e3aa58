SELECT population, source_csv, list_edition,
    max(server_count) FILTER (accelerator_vendor = 'NVIDIA') AS nvidia_count,
    max(server_count) FILTER (accelerator_vendor = 'AMD') AS amd_count,
    max(server_count) FILTER (accelerator_vendor = 'Intel') AS intel_count,
    max(server_count) FILTER (accelerator_vendor = 'other') AS other_count,
    nvidia_count + amd_count + intel_count + other_count AS accelerated_count
FROM accelerator_counts
GROUP BY population, source_csv, list_edition
