"""kpiworks: batch and streaming KPI jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   – table, CSV, snapshot and file-arrival readers, Parquet/CSV/JSON writers.
* ``functions`` – column expressions (time parsing, labels, JSON record decoding).
* ``operators`` – reusable DataFrame -> DataFrame building blocks (merges, validation,
  ranking, ordered prefix scans).
* ``plans``     – the domain jobs: music, listings, rentals, commerce, trips,
  telemetry and clickstream.
* ``streaming`` – Structured Streaming drivers for the event-stream jobs.
"""

__version__ = "0.1.0"
