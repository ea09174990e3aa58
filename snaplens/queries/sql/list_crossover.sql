WITH pairs AS (
    SELECT p.source_csv AS perf_csv, e.source_csv AS eco_csv, list_edition
    FROM ordered_editions p JOIN ordered_editions e USING (list_edition)
    WHERE p.list_name = 'perf' AND e.list_name = 'eco'
      AND 'system_id' IN p.present_columns AND 'system_id' IN e.present_columns
)
SELECT perf_csv, eco_csv, server_key, list_edition,
    CASE WHEN e.row_id IS NULL THEN 'perf' WHEN p.row_id IS NULL THEN 'eco' ELSE 'both' END AS listed_in,
    p.rank_number AS perf_rank, e.rank_number AS eco_rank
FROM (SELECT pairs.*, server_key, row_id, rank_number FROM pairs JOIN systems ON source_csv = perf_csv) p
FULL JOIN (SELECT pairs.*, server_key, row_id, rank_number FROM pairs JOIN systems ON source_csv = eco_csv) e
    USING (perf_csv, eco_csv, list_edition, server_key)
