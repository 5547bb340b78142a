"""Reference DuckDB SQL over the input tables, used by the tests to verify the results of some queries."""

from __future__ import annotations

from importlib import resources


def load_statements() -> dict[str, str]:
    """Load the reference SQL statements, keyed by query name."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
