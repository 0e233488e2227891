"""Structured Streaming versions of the refresh and monitoring jobs."""
