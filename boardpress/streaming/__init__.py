"""Structured Streaming jobs that incrementally update tables as orders, signups and uploads arrive.

Writes are idempotent: each micro-batch is committed under its batch ID and skipped if already committed.
Combined with the query checkpoint, this gives each job exactly-once semantics across restarts.
"""
