"""End-to-end jobs and named queries. Every query function takes ``(spark, folder)``, where
``folder`` holds the input tables as ``<name>.parquet``, and returns a DataFrame."""
