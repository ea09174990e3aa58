SELECT row_id, source_csv, server_key, gpu_column AS matched_column, cell AS matched_cell
FROM keyed JOIN cells USING (state, row_id)
WHERE target = gpu_column
