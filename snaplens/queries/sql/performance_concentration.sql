SELECT source_csv, top_percent, server_count, speeds[server_count] AS cutoff_rmax,
    list_sum(speeds[:server_count]) / list_sum(speeds) AS rmax_share
FROM (SELECT *, ceil(len(speeds) * top_percent / 100)::BIGINT AS server_count
      FROM (SELECT source_csv, list(speed ORDER BY speed DESC) AS speeds, unnest([1, 10, 50]) AS top_percent
            FROM systems WHERE speed > 0 GROUP BY source_csv))
