SELECT server_key, spell_no, arg_min(source_csv, step) AS first_csv, arg_max(source_csv, step) AS last_csv,
    count(*)::INT AS edition_count, min(rank_number) AS best_rank, bool_or(step = last_step) AS ongoing
FROM (SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY server_key ORDER BY step))::INT AS spell_no
      FROM (SELECT *, lag(step) OVER (PARTITION BY server_key ORDER BY step) IS DISTINCT FROM step - 1 AS opens
            FROM perf_systems))
GROUP BY ALL
