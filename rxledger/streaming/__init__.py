"""Structured Streaming versions of the incremental jobs.

Every job reads arriving Parquet files from a folder, keeps its progress and
state in a checkpoint location, and writes its result so that a stop and
restart at any point neither loses nor repeats rows:

* appends go to a file sink, whose commit log makes them exactly-once;
* maintained results (running counts, the scorecard, year-over-year volume)
  are streaming aggregations in ``complete`` mode, rewritten whole by each
  micro-batch, so replaying a batch after a failure writes the same table.

``run_available`` processes everything present and stops
(``Trigger.AvailableNow``), which suits scheduled incremental runs; the same
queries run continuously with a processing-time trigger.
"""
