SELECT cpu_vendor, count(*)::INT AS point_count, exp(regr_slope(y, x)) AS yearly_factor,
    exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1)) AS forecast_rmax
FROM (SELECT cpu_vendor, list_edition // 100 + list_edition % 100 / 12 AS x, ln(sum(speed)) AS y
      FROM perf_systems WHERE list_edition > 0 AND speed > 0 GROUP BY cpu_vendor, source_csv, list_edition)
GROUP BY cpu_vendor HAVING count(DISTINCT x) >= 3
