SELECT p.source_csv AS previous_source_csv, c.source_csv AS current_source_csv, c.server_key,
    p.rank_number AS previous_rank, c.rank_number AS current_rank, p.rank_number - c.rank_number AS places_gained,
    c.speed / p.speed AS rmax_ratio
FROM perf_systems p JOIN perf_systems c ON c.step = p.step + 1 AND c.server_key = p.server_key
