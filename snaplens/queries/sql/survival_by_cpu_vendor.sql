WITH stays AS (
    SELECT arg_min(cpu_vendor, step) AS cpu_vendor, count(*)::INT AS duration, bool_or(step = last_step) AS is_censored
    FROM (FROM perf_systems
          QUALIFY step - min(step) OVER (PARTITION BY server_key) + 1
              = rank() OVER (PARTITION BY server_key ORDER BY step))
    GROUP BY server_key HAVING min(step) > 1
), life_table AS (
    SELECT cpu_vendor, duration,
        (sum(count(*)) OVER (PARTITION BY cpu_vendor ORDER BY duration DESC))::BIGINT AS at_risk,
        count(*) FILTER (NOT is_censored) AS exits, count(*) FILTER (is_censored) AS censored
    FROM stays GROUP BY cpu_vendor, duration
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY cpu_vendor ORDER BY duration) AS survival FROM life_table
