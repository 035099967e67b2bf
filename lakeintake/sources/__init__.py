"""Data sources and sinks: databases, files, text tables and the lake itself."""
