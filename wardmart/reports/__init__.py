"""Management reports on the star schema.

Each report takes the models as DataFrames, either stored or computed on the fly. Where possible,
the fact table is aggregated before dimension joins and window functions. Results are not rounded.
"""
