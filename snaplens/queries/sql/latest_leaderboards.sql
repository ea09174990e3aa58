SELECT board, (row_number() OVER (PARTITION BY board ORDER BY rank_number NULLS LAST, row_id))::INT AS place,
    coalesce(list_rank, '') AS list_rank, coalesce(shown_name, '') AS system_name,
    coalesce(manufacturer, '') AS manufacturer, coalesce(country, '') AS country,
    coalesce(year_built, '') AS year_built, coalesce(processor, '') AS processor,
    coalesce(accelerator, '') AS accelerator
FROM (SELECT 'processor' AS board, * FROM labelled WHERE by_technology
      UNION ALL
      SELECT 'accelerator', * FROM labelled WHERE accelerator_vendor = 'AMD' AND 'accelerator' IN present_columns)
WHERE is_latest
QUALIFY place <= 10
