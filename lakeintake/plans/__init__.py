"""Loads, imports, exports and catalog updates, with operators and writes ordered so that they are safe to rerun."""
