"""Structured Streaming jobs.

Stateless jobs (greeting review, letter counts) use Spark's own sinks and
state. The windowed statistics jobs follow the rule of a watermark per
arrival batch, lateness measured from the window end and cumulative late
panes, which no built-in output mode gives; they run a ``foreachBatch``
processor (``streamlens.streaming.panes``) whose per-window state is a
versioned Parquet table under the job's checkpoint folder.
"""
