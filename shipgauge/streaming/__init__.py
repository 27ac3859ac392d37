"""Structured Streaming jobs that keep a warehouse up to date.

Observations can arrive days late and must never be dropped, so no watermark could safely evict
state. The queries are therefore stateless: each micro-batch is merged into warehouse tables, which
persist any required state. Replaying a batch after a restart is idempotent.
"""
