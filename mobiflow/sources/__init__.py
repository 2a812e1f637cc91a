"""Readers and writers: input tables, raw CSV files and stage tables."""
