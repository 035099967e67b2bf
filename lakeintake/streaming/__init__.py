"""Continuous ingestion with Structured Streaming. Each job can be stopped and restarted at any point."""
