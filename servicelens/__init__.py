"""servicelens: IT service-ticket analytics as Spark DataFrame jobs.

Ticket exports are ingested, categorised (keyword rules, a learned model and an
optional language model), summarised into dashboard tables, mined for text
signals and recurring problems, forecast per category and turned into alerts,
in batch or as Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
