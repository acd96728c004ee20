"""Data quality: declarative checks on the star schema and audits of issues masked by cleaning."""
