SELECT row_id, source_csv, key_kind, server_key, build_year, rank_number, rmax_number FROM keyed
