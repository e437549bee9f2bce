"""Structured Streaming versions of the ingestion and trend jobs."""
