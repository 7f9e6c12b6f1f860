"""Hospital prescribing analytics on Apache Spark.

Builds a monthly prescribing fact from raw dispensing lines, classifies products
by chapter and controlled-drug category, resolves organisation scopes (including
closed predecessors), and serves top-N rankings, breakdowns and monthly trends.
Every operator is a DataFrame-to-DataFrame transformation; the few functions that
write or decide (refresh, upsert, quarantine) say so in their docstrings.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
