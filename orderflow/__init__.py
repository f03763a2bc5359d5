"""orderflow: Spark-native jobs that turn messy order lines into multi-currency EUR reports.

Layers:

* ``orderflow.functions`` - Column expressions: reading text as numbers, dates and times.
* ``orderflow.operators`` - DataFrame -> DataFrame operators: deduplication, cleaning rules,
  exchange rates, reports, profiling, quality checks and incremental merges.
* ``orderflow.sources``   - readers and writers: tables, landed API pages, rate-service logs and
  live paged HTTP sources.
* ``orderflow.plans``     - end-to-end jobs and named queries over a folder of input tables.
* ``orderflow.streaming`` - restartable Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
