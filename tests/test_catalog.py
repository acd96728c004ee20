"""Check that QUERIES.md and the SQL definitions stay in sync with the code."""

from pathlib import Path

from wardmart import sql_definitions
from wardmart.catalog import discover_queries


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in query_docs


def test_every_sql_definition_is_used_by_a_query():
    definition_names = set(sql_definitions.names())
    statements = " ".join(
        sql_definitions.build_statement(name)
        for name in definition_names & set(discover_queries())
    )
    assert [name for name in definition_names if f"{name} AS (" not in statements] == []
