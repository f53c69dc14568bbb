"""Structured Streaming jobs: ticket snapshot upserts, priority alerts, export ingest.

Every job takes a source folder, an output table folder and a checkpoint
folder. Progress lives in the checkpoint, and each micro-batch writes once to
a folder named after its batch id (a retry reuses a complete folder), so a
restart neither repeats nor skips a batch.
"""
