"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that publish tables also accept output_dir, which defaults to a new folder under spark.checkpoint.dir.
"""
