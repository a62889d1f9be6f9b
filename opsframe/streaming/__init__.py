"""Structured Streaming jobs: continuous request metrics, log tails, dead letters and catalog changes.

Each job reads a file source, keeps its progress in a checkpoint folder,
and writes with an exactly-once file sink or idempotent ``foreachBatch``
writes keyed by batch id, so a stopped job resumes without loss or repeats.
"""
