WITH matching_texts AS (
    SELECT cohort_name, target, searchable
    FROM (SELECT DISTINCT target, searchable FROM cells) JOIN cohort_filters ON target_column = target
    WHERE try(regexp_matches(searchable, '(?i)' || rule_regex))
), membership AS (
    SELECT DISTINCT cohort_name, state, row_id FROM cells JOIN matching_texts USING (target, searchable)
)
SELECT cohort_name, source_csv, list_edition, build_year, count(*) AS server_count
FROM (FROM keyed JOIN membership USING (state, row_id) WHERE is_recent
      QUALIFY row_id = min(row_id) OVER (PARTITION BY cohort_name, source_csv, server_key))
GROUP BY ALL
