"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

The tests compare each query against its reference SQL. A statement reads another's result as the table `$other`.
"""

import re
from importlib.resources import files

_STATEMENT_REFERENCE = re.compile(r"\$([a-z_]+)")


def statement(name: str) -> str:
    """Return `<name>.sql` with its dependencies inlined as CTEs. Expects views named after the warehouse tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})"
        for cte, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name in topological order."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    dependencies = {
        cte: sql
        for ref in _STATEMENT_REFERENCE.findall(text)
        for cte, sql in _resolve_dependencies(ref).items()
    }
    return dependencies | {name: _STATEMENT_REFERENCE.sub(r"\1", text)}
