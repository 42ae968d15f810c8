"""Structured Streaming jobs over the rating feed and landing rating files.

Every job runs with a checkpoint location, so a restart resumes from the last
committed micro-batch. Outputs written from ``foreachBatch`` are keyed by the
batch id and overwritten when a batch is replayed, which makes them
exactly-once although ``foreachBatch`` itself is at-least-once.
"""
