"""Pipeline orchestration for nightly, catch-up and backfill runs."""
