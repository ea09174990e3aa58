SELECT source_csv, clean_site_id AS site_id, count(*) AS server_count, count(*) FILTER (is_amd) AS amd_count,
    count(DISTINCT manufacturer_group) AS maker_count, sum(speed) AS total_rmax, median(speed) AS median_rmax,
    first(server_key ORDER BY speed DESC, row_id) FILTER (speed > 0) AS flagship_key
FROM systems WHERE clean_site_id IS NOT NULL
GROUP BY ALL
