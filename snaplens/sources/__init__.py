"""Readers for list files and input tables, and writers for results."""
