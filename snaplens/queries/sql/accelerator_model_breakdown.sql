WITH latest AS (
    SELECT *, list_position(['NVIDIA', 'AMD', 'Intel', 'other', 'none'], accelerator_vendor) AS vendor_order,
        list_position(['A100 variants', 'Tesla V100', 'Volta GV100', 'Tesla P100', 'Tesla GP100', 'A40'], model_detail)
            AS detail_order
    FROM systems WHERE is_latest AND 'accelerator' IN present_columns
), families AS (
    SELECT rule_set, rule_label, min(rule_no) AS family_order
    FROM (SELECT *, row_number() OVER (ORDER BY rule_order, rule_id) AS rule_no FROM label_rules) GROUP BY ALL
), outline(depth, accelerator_vendor, item, server_count, path) AS (
    SELECT 0, NULL, 'Total systems', count(*), [0] FROM latest HAVING count(*) > 0
    UNION ALL
    SELECT 1, accelerator_vendor, accelerator_vendor, count(*), [vendor_order]
    FROM latest WHERE vendor_order > 0 GROUP BY ALL
    UNION ALL
    SELECT 2, accelerator_vendor, model_family, count(*),
        [vendor_order, CASE WHEN accelerator_vendor = 'Intel' THEN 0 ELSE family_order END]
    FROM latest JOIN families ON rule_set = lower(accelerator_vendor) || '_family' AND rule_label = model_family
    GROUP BY ALL
    UNION ALL
    SELECT 2, accelerator_vendor, model_family, count(*), [vendor_order, 1e9]
    FROM latest WHERE model_detail IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 3, accelerator_vendor, model_detail, count(*), [vendor_order, 1e9, detail_order]
    FROM latest WHERE detail_order > 0 GROUP BY ALL
    UNION ALL
    SELECT 2, 'other', accelerator, count(*), [vendor_order, -count(*)]
    FROM latest WHERE accelerator_vendor = 'other' GROUP BY accelerator, vendor_order
)
SELECT (row_number() OVER (ORDER BY path, item))::INT AS place, * EXCLUDE (path) FROM outline
