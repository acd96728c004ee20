"""Structured Streaming jobs that update their output tables as records arrive.

Admissions can arrive months late or carry far-future dates, so no job uses a watermark and late
data is never dropped. All jobs resume from their checkpoint, and batch retries are idempotent.
"""
