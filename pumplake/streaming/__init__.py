"""Structured Streaming jobs that update lake tables incrementally.

Readings can arrive weeks late and must never be dropped, so no stream uses a watermark. Each job returns a writer
with its checkpoint inside the lake; the caller sets the trigger and starts it. Micro-batch processing is idempotent,
so restarts are safe.
"""
