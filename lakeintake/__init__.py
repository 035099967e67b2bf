"""Ingest tables, files and topics into a data lake, and track deliveries and their lineage."""

__version__ = "0.1.0"
