"""Structured Streaming versions of the incidence and comparison jobs."""
