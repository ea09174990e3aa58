WITH marked AS (
    SELECT *, [texts['processor_generation'], texts['accelerator'], texts['total_cores']] AS hardware,
        lag(step) OVER life IS DISTINCT FROM step - 1 OR lag(hardware) OVER life IS DISTINCT FROM hardware AS opens
    FROM perf_systems WINDOW life AS (PARTITION BY server_key ORDER BY step)
)
SELECT server_key, version_no, arg_min(source_csv, step) AS valid_from_csv,
    last(next_csv ORDER BY step) AS valid_to_csv,
    hardware[1] AS processor_generation, hardware[2] AS accelerator, hardware[3] AS total_cores
FROM (SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY server_key ORDER BY step))::INT AS version_no FROM marked)
GROUP BY server_key, version_no, hardware
