WITH RECURSIVE stems AS (
    SELECT DISTINCT feed_id, 'csv/' || stem || '.csv' AS csv, 'cohort/' || stem || '_amd.csv' AS cohort
    FROM source_files
), needs(feed_id, output_path, input_path) AS (
    SELECT feed_id, cohort, csv FROM stems
    UNION SELECT feed_id, 'year_tables', cohort FROM stems
    UNION SELECT feed_id, 'report', unnest([csv, cohort, 'year_tables']) FROM stems
), input_times AS (
    SELECT feed_id, 'csv/' || stem || '.csv' AS output_path, modified_at FROM source_files
    UNION ALL
    SELECT n.feed_id, n.output_path, w.modified_at
    FROM needs n LEFT JOIN working_files w ON w.feed_id = n.feed_id AND w.output_path = n.input_path
), outputs AS (
    SELECT feed_id, output_path, coalesce(bool_or(forced), false) AS forced, count(w.modified_at) = 0 AS missing,
        coalesce(bool_or(i.modified_at > w.modified_at), false) AS older
    FROM input_times i LEFT JOIN working_files w USING (feed_id, output_path) LEFT JOIN feeds USING (feed_id)
    GROUP BY feed_id, output_path
), rebuilt AS (
    SELECT feed_id, output_path, false AS by_input FROM outputs WHERE forced OR missing OR older
    UNION
    SELECT n.feed_id, n.output_path, true
    FROM rebuilt r JOIN needs n ON n.feed_id = r.feed_id AND n.input_path = r.output_path
)
SELECT feed_id, output_path,
    CASE WHEN forced THEN 'forced' WHEN missing THEN 'missing' WHEN by_input THEN 'input_rebuilt'
         WHEN older THEN 'older' ELSE 'fresh' END AS reason,
    reason <> 'fresh' AS rebuild
FROM outputs LEFT JOIN (FROM rebuilt WHERE by_input) USING (feed_id, output_path)
