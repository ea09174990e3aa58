WITH entries AS (
    SELECT server_key, min(step) AS entry_step, arg_min(source_csv, step) AS entry_csv FROM perf_systems GROUP BY ALL
)
SELECT entry_csv, e.source_csv, e.step - entry_step AS editions_later, count(*) AS entered,
    count(s.row_id) AS still_listed, count(s.row_id) / count(*) AS retention
FROM entries JOIN perf_editions e ON e.step >= entry_step
LEFT JOIN perf_systems s ON s.step = e.step AND s.server_key = entries.server_key
GROUP BY ALL
