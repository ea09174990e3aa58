WITH counted AS (FROM cohort WHERE 'interconnect_family' IN present_columns),
chosen AS (
    SELECT family, (row_number() OVER (ORDER BY count(*) DESC, family))::INT AS place
    FROM counted WHERE is_latest GROUP BY family
), grid AS (
    SELECT source_csv, list_edition, unnest((SELECT list(chosen) FROM chosen), recursive := true)
    FROM (SELECT DISTINCT source_csv, list_edition FROM counted)
)
SELECT source_csv, list_edition, family AS interconnect_family, place, count(row_id) AS server_count
FROM grid LEFT JOIN counted USING (source_csv, list_edition, family)
GROUP BY ALL
