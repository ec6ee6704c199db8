"""Structured Streaming jobs over arriving export files.

Review and assessment records land as Parquet (or JSON) files in an
incoming folder.  Each job reads them with ``readStream`` and a declared
schema, keeps its state in Spark's checkpointed state store, and writes
to a sink that tolerates a restart: a replayed micro-batch rewrites its own
output instead of appending it twice.
"""
