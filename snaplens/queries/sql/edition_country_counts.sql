SELECT source_csv, list_edition, country_label AS country, count(*) AS server_count
FROM (FROM keyed WHERE is_recent AND 'country' IN present_columns
      QUALIFY row_id = min(row_id) OVER (PARTITION BY source_csv, server_key))
GROUP BY ALL
