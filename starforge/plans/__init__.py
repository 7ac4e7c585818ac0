"""Business jobs composed from the operators.

Each job comes in two layers: functions over DataFrames (testable on hand-made rows) and a
``(spark, source_dir)`` entry point that reads a dataset folder and returns the result.
"""
