"""Streaming and incremental versions of the jobs.

* ``jobs``        -- Structured Streaming jobs: running name counts, latest counts merged
  per micro-batch, incident totals, weekly windows, first-seen catalog entries
* ``incremental`` -- repeated batch runs: high-water-mark name counts and ledgered merges
* ``tables``      -- idempotent merges into Parquet targets (touched partitions only)
* ``sources``     -- tables read as streams of appended files

Progress lives in checkpoint folders under ``spark.checkpoint.dir`` (or a
folder the caller names), so a stopped job resumes without losing or
double-counting rows.
"""
