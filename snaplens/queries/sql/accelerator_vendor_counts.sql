SELECT * EXCLUDE (seq) FROM accelerator_counts
