"""Star schema with one admissions fact table and four dimension tables."""
