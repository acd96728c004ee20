"""Models trained on historical stays and evaluated with a time-based train/test split."""
