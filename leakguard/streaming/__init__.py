"""Structured Streaming jobs: export ingestion, monthly profile and prediction monitoring.

Each job reads its source tables as file streams, keeps its progress in a
checkpoint folder and writes its result through idempotent upserts, so a
stopped job resumes where it left off without losing or double-counting rows,
and the result does not depend on how the input is cut into micro-batches.
"""
