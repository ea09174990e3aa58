WITH candidates AS (
    SELECT anchor_year, unnest(generate_series(anchor_year - 5, anchor_year))::INT AS build_year
    FROM unnest([2024, 2026, 2030, 2040]) anchors(anchor_year)
), checked AS (
    SELECT *, EXISTS (FROM cohort WHERE cohort.build_year = candidates.build_year) AS has_data FROM candidates
), kept AS (
    SELECT *, NOT bool_or(has_data) OVER (PARTITION BY anchor_year) AS is_fallback FROM checked
    QUALIFY has_data OR is_fallback
)
SELECT anchor_year, build_year,
    (row_number() OVER (PARTITION BY anchor_year ORDER BY build_year DESC))::INT AS place, is_fallback
FROM kept
