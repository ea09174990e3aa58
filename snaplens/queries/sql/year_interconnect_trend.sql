WITH counted AS (
    SELECT *, build_year || ' | ' || family AS combo_label FROM cohort
    WHERE is_recent AND 'interconnect_family' IN present_columns
), chosen AS (
    SELECT combo_label, build_year, family, (row_number() OVER (ORDER BY count(*) DESC, combo_label))::INT AS place
    FROM counted WHERE is_latest GROUP BY combo_label, build_year, family QUALIFY place <= 20
), grid AS (
    SELECT source_csv, list_edition, unnest((SELECT list(chosen) FROM chosen), recursive := true)
    FROM (SELECT DISTINCT source_csv, list_edition FROM counted)
)
SELECT source_csv, list_edition, combo_label, build_year, family AS interconnect_family, place,
    count(row_id) AS server_count
FROM grid LEFT JOIN counted USING (source_csv, list_edition, combo_label, build_year, family)
GROUP BY ALL
