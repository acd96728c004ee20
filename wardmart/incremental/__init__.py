"""Incremental table updates that avoid full rebuilds. Every job is safe to rerun."""
