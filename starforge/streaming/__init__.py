"""Structured Streaming jobs: log ingest, keyed-table upsert and play-fact append.

Each job reads a folder of arriving JSON-lines files with a declared schema, keeps its
progress in a checkpoint folder, and writes each micro-batch idempotently (one output
folder per batch id, overwritten on replay), so a restart neither loses nor repeats a file.
"""
