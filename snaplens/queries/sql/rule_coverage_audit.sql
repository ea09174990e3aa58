SELECT rule_id, rule_set, rule_label, count(row_id) AS match_count, count(*) FILTER (wins) AS win_count,
    count(DISTINCT text) AS text_count
FROM label_rules LEFT JOIN rule_matches USING (rule_id, rule_set, rule_label)
GROUP BY ALL
