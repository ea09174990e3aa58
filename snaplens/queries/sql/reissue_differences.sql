WITH delivered AS (
    FROM all_rows WHERE state = 'reissue' AND source_csv IN (SELECT source_csv FROM editions)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY reissue_id, server_key)
), loaded AS (
    SELECT s.* REPLACE (r.reissue_id AS reissue_id) FROM systems s JOIN edition_reissues r USING (source_csv)
)
SELECT reissue_id, server_key, source_csv,
    CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    CASE WHEN difference = 'changed' THEN concat_ws(',',
        CASE WHEN a.system_name IS DISTINCT FROM b.system_name THEN 'system_name' END,
        CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
        CASE WHEN a.year_built IS DISTINCT FROM b.year_built THEN 'year_built' END,
        CASE WHEN a.processor_generation IS DISTINCT FROM b.processor_generation THEN 'processor_generation' END,
        CASE WHEN a.accelerator IS DISTINCT FROM b.accelerator THEN 'accelerator' END,
        CASE WHEN a.rmax IS DISTINCT FROM b.rmax THEN 'rmax' END) END AS changed_columns
FROM loaded a FULL JOIN delivered b USING (reissue_id, server_key, source_csv)
WHERE changed_columns IS DISTINCT FROM ''
