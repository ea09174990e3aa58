WITH months AS (
    SELECT feed_id, site_base, forced, lower(list_type) AS kind,
        unnest(generate_series(make_date(year(as_of_date) - coalesce(span_years, 4) + 1, 1, 1),
                               as_of_date, INTERVAL 1 MONTH))
            AS due
    FROM feeds WHERE kind IN ('perf', 'eco') AND coalesce(span_years, 4) >= 1
), wanted AS (
    SELECT feed_id, strftime(due, '%Y%m')::INT AS list_edition, kind AS list_type,
        CASE kind WHEN 'perf' THEN 'PERF_' ELSE 'eco_top_' END || strftime(due, '%Y%m.xlsx') AS file_name,
        site_base || '/lists/' || kind || strftime(due, '/%Y/%m/') AS page_url,
        CASE kind WHEN 'perf' THEN page_url || 'download/' ELSE site_base || '/files/eco/' END
            || file_name AS default_url,
        forced
    FROM months WHERE month(due) IN (6, 11)
)
SELECT * EXCLUDE (forced) FROM wanted w
WHERE forced OR NOT EXISTS (FROM raw_files r WHERE r.feed_id = w.feed_id AND r.file_name = w.file_name)
