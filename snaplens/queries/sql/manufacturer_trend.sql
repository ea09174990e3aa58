WITH counted AS (
    SELECT * REPLACE (if('manufacturer' IN present_columns, manufacturer_group, 'Unknown') AS manufacturer_group)
    FROM systems
), chosen AS (
    SELECT manufacturer_group, (row_number() OVER (ORDER BY count(*) DESC, manufacturer_group))::INT AS place
    FROM counted WHERE is_latest GROUP BY manufacturer_group QUALIFY place <= 10
), grid AS (
    SELECT source_csv, list_edition, unnest((SELECT list(chosen) FROM chosen), recursive := true) FROM ordered_editions
)
SELECT source_csv, list_edition, manufacturer_group, place, count(row_id) AS server_count
FROM grid LEFT JOIN counted USING (source_csv, list_edition, manufacturer_group)
GROUP BY ALL
