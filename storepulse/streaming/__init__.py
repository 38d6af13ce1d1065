"""Structured Streaming versions of the incremental jobs.

Each stream job reads its source folders as file streams and handles every
micro-batch with ``foreachBatch``:

1. the batch's rows are de-duplicated and merged into append-only Parquet
   state tables (rows already present are dropped with an anti join, so a
   batch replayed after a crash adds nothing twice);
2. the days the new rows touch are recomputed from the state tables with the
   same batch operators the nightly jobs use, and only those day partitions of
   the result table are overwritten.

Results are therefore exact whatever the arrival order, however late a row
is, and across any number of restarts (offsets live in the checkpoint
folder).  No row is dropped for lateness and no unbounded streaming state is
kept: the state tables are ordinary Parquet tables.
"""
