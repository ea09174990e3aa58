SELECT b.* EXCLUDE (state),
    CASE WHEN a.state IS NULL THEN 'new'
         WHEN (a.previous_count, a.current_count, a.added, a.dropped)
            = (b.previous_count, b.current_count, b.added, b.dropped)
         THEN 'same' ELSE 'changed' END AS row_state
FROM (FROM transitions WHERE state = 'merged') b
LEFT JOIN (FROM transitions WHERE state = 'loaded') a USING (previous_source_csv, current_source_csv, build_year)
