"""Caller analytics: distinct counts, identity resolution and contact subjects."""
