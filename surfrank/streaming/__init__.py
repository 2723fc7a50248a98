"""Structured Streaming jobs over the dump files and the revision feed as they land.

Every job reads a folder of landed Parquet files (or a glob matching them), keeps its
progress in a checkpoint folder, and writes its output so that a restart after a stop
neither loses nor repeats rows: either a file sink (exactly-once through its commit log)
or ``foreachBatch`` writing one folder per batch id, which a replayed batch overwrites.
"""
