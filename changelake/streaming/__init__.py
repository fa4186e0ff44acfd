"""Structured Streaming refreshes of the lake: silver, daily GMV, quarantine and arrival volume.

Streams read newly landed change-log files. Late rows are never dropped (there is no watermark),
progress is checkpointed, and every batch writes to a location named by its batch id or replaces
exactly what it recomputes, so a retried or restarted batch changes nothing.
"""
