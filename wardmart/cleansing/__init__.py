"""Validate raw records and cast them to typed columns. Row-level cleansing needs no shuffle."""
