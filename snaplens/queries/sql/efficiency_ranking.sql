SELECT source_csv, server_key, speed / numbers['power_kw'] AS gflops_per_watt,
    row_number() OVER (PARTITION BY source_csv ORDER BY gflops_per_watt DESC, row_id) AS efficiency_rank
FROM systems WHERE speed > 0 AND numbers['power_kw'] > 0
