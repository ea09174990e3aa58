WITH pairs AS (
    SELECT list_name, lag(source_csv) OVER (PARTITION BY list_name ORDER BY seq) AS earlier, source_csv AS later
    FROM ordered_editions QUALIFY earlier IS NOT NULL
)
SELECT list_name, earlier AS previous_source_csv, later AS current_source_csv, build_year,
    count(p.row_id) AS previous_count, count(c.row_id) AS current_count,
    count(*) - count(p.row_id) AS added, count(*) - count(c.row_id) AS dropped,
    count(c.row_id) - count(p.row_id) AS net_change
FROM (SELECT pairs.*, server_key, build_year, row_id FROM pairs JOIN cohort ON source_csv = earlier AND is_recent) p
FULL JOIN (SELECT pairs.*, server_key, build_year, row_id FROM pairs JOIN cohort ON source_csv = later AND is_recent) c
    USING (list_name, earlier, later, server_key, build_year)
GROUP BY ALL
