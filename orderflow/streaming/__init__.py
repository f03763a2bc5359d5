"""Restartable Structured Streaming jobs.

Each job reads a table as a stream and handles every micro-batch in ``foreachBatch``, where the
batch is a static DataFrame: copies are counted with map-side partial aggregation before any
shuffle. State that must outlive a batch (rows already seen, pages already landed, the merged
order lines) is kept in tables on shared storage, written under ``epoch=<batch id>``. A batch
replayed after a restart overwrites its own epoch and reads only earlier epochs, so no row is
lost or written twice, and stream progress lives in the query's checkpoint.
"""
