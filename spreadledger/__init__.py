"""Spark jobs for a crypto exchange: a bid-ask spread monitor and a daily user-activity warehouse.

Subpackages:

- ``functions``: column expressions (price parsing, quote clocks, JSON envelopes).
- ``sources``: readers for landed feed responses, staging snapshots and CSV folders.
- ``operators``: DataFrame-to-DataFrame steps (market pricing, the dimensional model,
  audits and reports).
- ``sinks``: archive, report and alert writers.
- ``streaming``: Structured Streaming queries for the monitor.
- ``plans``: end-to-end jobs that take a session and a folder of tables.
"""

__version__ = "0.1.0"
