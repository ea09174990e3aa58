SELECT *, server_count / sum(server_count) OVER (PARTITION BY source_csv) AS count_share,
    total_rmax / nullif(sum(total_rmax) OVER (PARTITION BY source_csv), 0) AS rmax_share
FROM (SELECT source_csv, list_edition, cpu_vendor, count(*) AS server_count, coalesce(sum(speed), 0) AS total_rmax
      FROM systems GROUP BY ALL)
