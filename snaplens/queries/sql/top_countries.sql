SELECT (row_number() OVER (ORDER BY count(*) DESC, country_label))::INT AS place,
    country_label AS country, count(*) AS server_count, source_csv
FROM cohort WHERE is_latest AND is_recent AND 'country' IN present_columns
GROUP BY country_label, source_csv
QUALIFY place <= 10
