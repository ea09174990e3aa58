SELECT file_id, feed_id, file_name, file_format, octet_length(file_bytes) AS size_bytes, version_count,
    coalesce(try_cast(regexp_extract(stem, '20\d{4}') AS INT),
             try_cast(regexp_extract(stem, '20\d\d') AS INT) * 100, 0) AS list_edition,
    coalesce(nullif(regexp_extract(stem, '20\d\d'), ''), stem) AS source_list,
    (row_number() OVER (PARTITION BY feed_id ORDER BY list_edition, stem || '.csv', file_name))::INT AS edition_seq
FROM source_files
