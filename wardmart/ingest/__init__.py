"""Ingestion of nightly files into typed tables: landing, validation, reading and loading."""
