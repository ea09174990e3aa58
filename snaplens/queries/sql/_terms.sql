-- The relations that the statements share. `state` is 'loaded' for the editions as first loaded, 'merged' for the
-- editions after the reissues have been applied, and 'reissue' for every reissue by itself.
WITH RECURSIVE
winning_reissues AS (
    SELECT r.*, CASE WHEN e.source_csv IS NULL THEN 'added' ELSE 'replaced' END AS action
    FROM (FROM edition_reissues
          QUALIFY row_number() OVER (PARTITION BY source_csv ORDER BY modified_at DESC, reissue_id DESC) = 1) r
    LEFT JOIN editions e ON e.source_csv = r.source_csv
    WHERE e.source_csv IS NULL OR r.modified_at > e.modified_at
),
edition_files AS (
    SELECT 'loaded' AS state, NULL::BIGINT AS reissue_id, *, NULL AS action FROM editions
    UNION ALL SELECT 'reissue', *, NULL FROM edition_reissues
    UNION ALL SELECT 'merged', * FROM winning_reissues
    UNION ALL SELECT 'merged', NULL, *, 'kept' FROM editions ANTI JOIN winning_reissues USING (source_csv)
),
all_editions AS (
    SELECT *,
        (row_number() OVER in_order)::INT AS seq,
        lag(source_csv) OVER in_order AS previous_source_csv,
        lead(source_csv) OVER in_order IS NULL AS is_latest,
        regexp_replace(source_csv, '\.[^.]*$', '') AS short_label,
        coalesce(nullif(regexp_extract(short_label, '20\d\d'), ''), short_label) AS source_list
    FROM (SELECT *, coalesce(try_cast(regexp_extract(source_csv, '20\d{4}') AS INT),
                             try_cast(regexp_extract(source_csv, '20\d\d') AS INT) * 100, 0) AS list_edition
          FROM edition_files)
    WINDOW in_order AS (PARTITION BY state ORDER BY list_edition, source_csv)
),
all_rows AS (
    SELECT *,
        CASE WHEN 'system_name' IN present_columns THEN system_name ELSE computer END AS shown_name,
        CASE WHEN 'system_id' IN present_columns THEN 'system_id'
             WHEN NOT list_has_any(present_columns, ['system_name', 'computer']) THEN 'row'
             WHEN 'site_id' IN present_columns THEN 'name_site'
             ELSE 'name' END AS key_kind,
        regexp_replace(system_id, '\.0$', '') AS clean_system_id,
        regexp_replace(site_id, '\.0$', '') AS clean_site_id,
        CASE key_kind WHEN 'system_id' THEN coalesce(clean_system_id, 'nan')
                      WHEN 'name_site' THEN coalesce(shown_name, 'nan') || '::' || coalesce(clean_site_id, 'nan')
                      WHEN 'name' THEN coalesce(shown_name, 'nan')
                      ELSE row_id::VARCHAR END AS server_key,
        CASE WHEN 'processor_technology' IN present_columns THEN processor_technology
             WHEN 'processor_generation' IN present_columns THEN processor_generation
             WHEN 'processor' IN present_columns THEN processor END AS cpu_text
    FROM (SELECT e.*, l.* EXCLUDE (source_csv)
          FROM all_editions e JOIN listings l USING (source_csv) WHERE e.reissue_id IS NULL
          UNION ALL BY NAME
          SELECT e.*, l.* EXCLUDE (reissue_id) FROM all_editions e JOIN reissued_listings l USING (reissue_id))
),
-- One row per cell that is not blank.
-- DuckDB's \b, \w and \s know only ASCII, so `searchable` has stand-ins for the rest.
cells AS (
    SELECT state, row_id, target, cell,
        regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text,
        regexp_replace(regexp_replace(text, '[^\PL[:ascii:]]', '_', 'g'), '[^\PZ ]', chr(9), 'g') AS searchable,
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(text AS DOUBLE))
             THEN try_cast(text AS DOUBLE) END AS number
    FROM all_rows UNPIVOT (cell FOR target IN (
        list_rank, system_id, system_name, site, site_id, country, market_segment, manufacturer, year_built, computer,
        processor, processor_generation, processor_technology, accelerator, accelerator_cores, interconnect_family,
        total_cores, rmax, power_kw, cpu_text))
    WHERE text <> ''
),
readings AS (
    SELECT state, row_id,
        map(list(target), list(text)) AS texts,
        map(list(target), list(number)) AS numbers,
        list(target) FILTER (regexp_matches(searchable, '(?i)\bamd\b')) AS with_amd_word,
        list(target) FILTER (regexp_matches(searchable, '(?i)\b(amd|epyc|opteron|athlon|zen-\d|mi\d{3})\b'))
            AS with_amd_text,
        list(target) FILTER (regexp_matches(searchable, '(?i)\b(instinct|mi\d{2,4}\w*)\b')) AS with_gpu_text
    FROM cells GROUP BY ALL
),
typed_rows AS (
    SELECT *,
        numbers['list_rank'] AS rank_number,
        numbers['rmax'] AS rmax_number,
        CASE WHEN rmax_number > 0 THEN rmax_number END AS speed,
        CASE WHEN numbers['year_built'] % 1 = 0 THEN try_cast(numbers['year_built'] AS INT) END AS build_year,
        coalesce(build_year BETWEEN 2021 AND 2026, false) AS is_recent,
        coalesce('processor_generation' IN with_amd_word, false) AS is_amd,
        CASE WHEN 'processor_technology' IN present_columns
             THEN coalesce('processor_technology' IN with_amd_text, false)
             ELSE is_amd END AS by_technology,
        [c FOR c IN ['accelerator', 'processor', 'processor_generation', 'computer', 'system_name', 'system_id']
           IF list_contains(with_gpu_text, c)][1] AS gpu_column,
        coalesce(country, 'Unknown') AS country_label,
        CASE WHEN trim(regexp_replace(lower(interconnect_family), '[^a-z0-9]+', ' ', 'g'))
                  IN ('ethernet', 'gigabit ethernet')
             THEN 'Ethernet' ELSE coalesce(texts['interconnect_family'], 'Unknown') END AS family,
        coalesce(regexp_full_match(replace(accelerator, ',', ''),
            '(?i)[\pZ\t-\r\x85]*[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?'
            || '|inf|infinity|nan)[\pZ\t-\r\x85]*'
        ), false) AS bare_count
    FROM all_rows LEFT JOIN readings USING (state, row_id)
),
ordered_editions AS (FROM all_editions WHERE state = 'loaded'),
keyed AS (FROM typed_rows WHERE state = 'loaded'),

rule_matches AS (
    SELECT c.row_id, c.text, r.*,
        row_number() OVER (PARTITION BY c.row_id, r.rule_set ORDER BY r.rule_order, r.rule_id) = 1 AS wins
    FROM cells c JOIN (
        SELECT * FROM (SELECT DISTINCT target, searchable FROM cells) JOIN label_rules ON target_column = target
        WHERE try(regexp_matches(searchable, '(?i)' || rule_regex))
    ) r USING (target, searchable)
    WHERE c.state = 'loaded'
),
labelled AS (
    SELECT *,
        coalesce(won['cpu_vendor'], 'Other') AS cpu_vendor,
        CASE WHEN texts['accelerator'] IS NULL OR bare_count THEN 'none'
             ELSE coalesce(won['accelerator_vendor'], 'other') END AS accelerator_vendor,
        CASE WHEN accelerator_vendor IN ('NVIDIA', 'AMD', 'Intel') THEN accelerator_vendor
             WHEN accelerator_vendor <> 'none' THEN 'Other' END AS gpu_vendor,
        CASE accelerator_vendor
             WHEN 'NVIDIA' THEN coalesce(won['nvidia_family'], 'Ampere and older (A100, V100, Volta, P100, A40, etc.)')
             WHEN 'AMD' THEN coalesce(won['amd_family'], 'Other AMD')
             WHEN 'Intel' THEN coalesce(won['intel_family'], 'Other Intel') END AS model_family,
        CASE WHEN model_family LIKE 'Ampere and older (%'
             THEN coalesce(won['nvidia_detail'], 'Other Ampere and older') END AS model_detail,
        CASE WHEN texts['manufacturer'] IS NULL THEN 'Unknown'
             ELSE coalesce(won['manufacturer_group'], texts['manufacturer']) END AS manufacturer_group
    FROM keyed LEFT JOIN (
        SELECT row_id, map(list(rule_set), list(rule_label)) AS won FROM rule_matches WHERE wins GROUP BY row_id
    ) USING (row_id)
),

systems AS (FROM labelled QUALIFY row_id = min(row_id) OVER (PARTITION BY source_csv, server_key)),
cohort AS (FROM labelled WHERE is_amd QUALIFY row_id = min(row_id) OVER (PARTITION BY source_csv, server_key)),
populations AS (SELECT 'all' AS population, * FROM systems UNION ALL SELECT 'cohort', * FROM cohort),
accelerator_counts AS (
    SELECT population, source_csv, g.list_edition, g.seq, accelerator_vendor, count(s.row_id) AS server_count
    FROM (SELECT *, unnest(['NVIDIA', 'AMD', 'Intel', 'none', 'other']) AS accelerator_vendor
          FROM (SELECT *, unnest(['all', 'cohort']) AS population FROM ordered_editions)) g
    LEFT JOIN (FROM populations WHERE 'accelerator' IN present_columns) s
        USING (population, source_csv, accelerator_vendor)
    GROUP BY ALL
),
year_counts AS (
    SELECT population, source_csv, list_edition, build_year, count(*) AS server_count
    FROM (SELECT 'cohort' AS population, * FROM cohort WHERE is_recent
          UNION ALL
          SELECT 'gpu', * FROM labelled
          WHERE gpu_column IS NOT NULL AND is_recent
            AND (build_year IN (SELECT build_year FROM cohort) OR NOT EXISTS (FROM cohort WHERE is_recent))
          QUALIFY row_id = min(row_id) OVER (PARTITION BY source_csv, server_key))
    GROUP BY ALL
),

-- Cohort members on either side of each pair of consecutive editions, in both states.
members AS (
    SELECT state, seq, source_csv, server_key, build_year FROM typed_rows WHERE is_amd AND state <> 'reissue'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY state, source_csv, server_key) AND build_year IS NOT NULL
),
paired_members AS (
    SELECT state, e.previous_source_csv, e.source_csv AS current_source_csv, build_year, server_key,
        p.source_csv IS NOT NULL AS in_previous, c.source_csv IS NOT NULL AS in_current
    FROM (SELECT * REPLACE (seq + 1 AS seq) FROM members) p
    FULL JOIN members c USING (state, seq, build_year, server_key)
    JOIN all_editions e USING (state, seq)
    WHERE e.previous_source_csv IS NOT NULL
),
transitions AS (
    SELECT state, previous_source_csv, current_source_csv, build_year,
        count(*) FILTER (in_previous) AS previous_count, count(*) FILTER (in_current) AS current_count,
        count(*) FILTER (NOT in_previous) AS added, count(*) FILTER (NOT in_current) AS dropped,
        current_count - previous_count AS net_change
    FROM paired_members WHERE build_year BETWEEN 2021 AND 2026
    GROUP BY state, previous_source_csv, current_source_csv, build_year
),

-- The speed list alone: `step` counts its editions.
perf_editions AS (
    SELECT source_csv, (row_number() OVER (ORDER BY seq))::INT AS step, count(*) OVER () AS last_step,
        lag(source_csv) OVER (ORDER BY seq) AS previous_csv, lead(source_csv) OVER (ORDER BY seq) AS next_csv
    FROM ordered_editions WHERE list_name = 'perf'
),
perf_systems AS (FROM systems JOIN perf_editions USING (source_csv)),

tags AS (
    SELECT DISTINCT texts['system_name'] AS tag_name, clean_site_id, source_csv, clean_system_id AS id FROM keyed
    WHERE tag_name IS NOT NULL AND clean_site_id IS NOT NULL AND id IS NOT NULL
),
sound_tags AS (
    FROM tags ANTI JOIN (SELECT tag_name, clean_site_id FROM tags
                         GROUP BY tag_name, clean_site_id, source_csv HAVING count(*) > 1)
    USING (tag_name, clean_site_id)
),
id_links AS (SELECT DISTINCT a.id, b.id AS other FROM sound_tags a JOIN sound_tags b USING (tag_name, clean_site_id)),
id_reach AS (
    SELECT DISTINCT clean_system_id AS system_id, clean_system_id AS id FROM keyed WHERE clean_system_id IS NOT NULL
    UNION SELECT r.system_id, l.other FROM id_reach r JOIN id_links l USING (id)
),
identities AS (SELECT system_id, min(id) AS identity_id, count(*) AS id_count FROM id_reach GROUP BY system_id),

source_files AS (
    SELECT *,
        lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS file_format,
        regexp_replace(file_name, '\.[^.]*$', '') AS stem,
        count(*) OVER (PARTITION BY feed_id, file_name) AS version_count
    FROM raw_files WHERE file_format IN ('csv', 'tsv', 'xlsx', 'xls') AND file_name NOT LIKE '.%'
    QUALIFY row_number() OVER (PARTITION BY feed_id, file_name ORDER BY modified_at DESC, file_id DESC) = 1
)
