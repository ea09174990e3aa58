WITH counted AS (FROM cohort WHERE is_recent AND 'country' IN present_columns),
chosen AS (
    SELECT country_label, (row_number() OVER (ORDER BY count(*) DESC, country_label))::INT AS place
    FROM counted WHERE is_latest GROUP BY country_label QUALIFY place <= 10
), grid AS (
    SELECT source_csv, list_edition, unnest((SELECT list(chosen) FROM chosen), recursive := true)
    FROM (SELECT DISTINCT source_csv, list_edition FROM counted JOIN chosen USING (country_label))
)
SELECT source_csv, list_edition, country_label AS country, place, count(row_id) AS server_count
FROM grid LEFT JOIN counted USING (source_csv, list_edition, country_label)
GROUP BY ALL
