SELECT rule_set, (row_number() OVER (PARTITION BY rule_set ORDER BY count(*) DESC, cell_text))::INT AS place,
    cell_text, count(*) AS listing_count, count(DISTINCT source_csv) AS edition_count
FROM (SELECT 'cpu_vendor' AS rule_set, texts['cpu_text'] AS cell_text, * FROM labelled
      UNION ALL SELECT 'accelerator_vendor', texts['accelerator'], * FROM labelled WHERE NOT bare_count
      UNION ALL SELECT 'manufacturer_group', texts['manufacturer'], * FROM labelled)
WHERE cell_text IS NOT NULL AND won[rule_set] IS NULL
GROUP BY rule_set, cell_text
QUALIFY place <= 20
