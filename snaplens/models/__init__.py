"""Spark ML models trained on the listings and evaluated on held-out rows."""
