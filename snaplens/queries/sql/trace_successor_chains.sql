WITH RECURSIVE debuts AS (
    FROM perf_systems QUALIFY step = min(step) OVER (PARTITION BY server_key)
), farewells AS (
    FROM perf_systems QUALIFY step = max(step) OVER (PARTITION BY server_key)
), successors AS (
    SELECT f.server_key, f.step = f.last_step AS still_listed, arg_min(d.server_key, d.row_id) AS successor_key
    FROM farewells f LEFT JOIN debuts d ON d.step = f.step + 1 AND d.clean_site_id = f.clean_site_id
    GROUP BY ALL
), walk AS (
    SELECT server_key, successor_key, server_key AS final_key, 0 AS hops FROM successors
    UNION ALL
    SELECT w.server_key, w.successor_key, s.successor_key, hops + 1
    FROM walk w JOIN successors s ON s.server_key = w.final_key AND s.successor_key IS NOT NULL
)
SELECT w.*, s.still_listed FROM walk w JOIN successors s ON s.server_key = w.final_key AND s.successor_key IS NULL
