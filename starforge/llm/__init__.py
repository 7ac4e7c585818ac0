"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame and a ``(spark, source_dir)`` job that applies it
to a whole table of a dataset folder.
"""
