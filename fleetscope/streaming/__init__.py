"""Structured Streaming versions of the live monitors."""
