"""streamlens: text and keyed-measurement analytics on Spark DataFrames.

The library normalises and filters lines of text, counts letter frequencies
across a corpus, parses ``location,temperature`` lines, and computes
per-key statistics over event-time windows with watermarks, allowed lateness,
cumulative revisions for late data and windowed file output, in batch and in
Structured Streaming.

Sub-packages:

* ``functions``  – Column expressions (letters, case mapping, parsing, windows).
* ``operators``  – DataFrame -> DataFrame building blocks (counts, statistics,
  lateness, panes, user-function surfaces).
* ``sources``    – readers and writers for tables and text files.
* ``plans``      – end-to-end queries and jobs over named tables.
* ``streaming``  – Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
