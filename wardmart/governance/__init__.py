"""Data governance: retention, de-identified research extracts and a certified star schema."""
