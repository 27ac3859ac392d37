"""Idempotent write jobs: collection, merging, backfills and publishing."""
