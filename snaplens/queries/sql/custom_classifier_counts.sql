WITH grid AS (
    SELECT source_csv, list_edition,
        unnest((SELECT list(DISTINCT struct_pack(rule_set, rule_label)) FROM label_rules), recursive := true)
    FROM ordered_editions
)
SELECT source_csv, list_edition, rule_set, rule_label, count(row_id) AS server_count
FROM grid LEFT JOIN (FROM systems JOIN rule_matches USING (row_id) WHERE wins)
    USING (source_csv, list_edition, rule_set, rule_label)
GROUP BY ALL
