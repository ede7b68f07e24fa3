"""Readers that turn stored tables into the canonical DataFrames."""
