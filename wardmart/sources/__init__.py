"""Data sources and sinks: drop files, raw tables and the warehouse."""
