"""changelake: turn purchase change-data-capture logs into current-state tables and daily metrics.

The library is a set of ``DataFrame -> DataFrame`` operators (``changelake.operators``), scalar
column functions (``changelake.functions``), readers and writers for the lake layers
(``changelake.sources``), composed silver/gold plans (``changelake.plans``), Structured Streaming
refreshes (``changelake.streaming``) and ready-to-run jobs over a lake root (``changelake.jobs``).
"""

__version__ = "0.1.0"
