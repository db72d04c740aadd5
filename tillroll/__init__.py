"""tillroll: per-state sales rollups from raw delimited feeds, built on Spark DataFrames.

Customer and point-of-sale feeds arrive as ``#``-separated text lines. The
library validates and types them, sets bad lines aside with a reason,
attributes every sale to its customer's latest state, and totals revenue per
state at five UTC grains (hour, day, month, year, all time). The typed rollup
is the main product; the delimited text report is a rendering of it.

Sub-packages:

* ``functions``  -- column expressions (parsing, calendar parts, key rendering)
* ``sources``    -- readers for feed tables, text files and sale topics
* ``operators``  -- DataFrame-to-DataFrame steps (validate, enrich, roll up, report)
* ``plans``      -- end-to-end batch jobs that write tables and reports
* ``streaming``  -- Structured Streaming jobs over landing files and topics
* ``jobs``       -- named jobs over a folder of feed tables
"""

__version__ = "0.1.0"
