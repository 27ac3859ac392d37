"""Shared column expressions for timestamps, ratios, states and performance tiers."""
