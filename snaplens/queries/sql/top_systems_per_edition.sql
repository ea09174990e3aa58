SELECT source_csv, (row_number() OVER by_rank)::INT AS place, row_id, server_key, list_rank, system_name, rmax
FROM keyed
WINDOW by_rank AS (
    PARTITION BY source_csv ORDER BY CASE WHEN 'list_rank' IN present_columns THEN rank_number END NULLS LAST, row_id)
QUALIFY place <= 10
