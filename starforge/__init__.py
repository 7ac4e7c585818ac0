"""starforge: data modelling and warehouse analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  - column expressions (calendar keys, epoch conversion, text to number).
* ``sources``    - readers and writers: source tables, CSV and JSON logs, saved tables.
* ``operators``  - reusable DataFrame -> DataFrame operators (keyed tables, surrogate keys,
  validation checks, OLAP helpers, remodelling).
* ``plans``      - the business jobs composed from them (sales star, play star, reports).
* ``streaming``  - Structured Streaming versions of the log ingest and keyed-table jobs.
"""

__version__ = "0.1.0"
