"""Column expressions that use only built-in Spark functions and never raise on malformed text.

Functions that read a raw field take its column name; the others accept any Column.
"""
