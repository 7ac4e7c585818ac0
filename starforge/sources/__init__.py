"""Readers and writers: source tables, event CSV and JSON logs, saved tables."""
