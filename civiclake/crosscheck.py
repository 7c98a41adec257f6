"""Independent DuckDB SQL reference implementations for testing the queries with exact results.

Each statement is in the `sql` directory next to its query's code and favours clarity over speed. It
reads the input tables by name, along with any statements declared in a `-- uses:` line. An entry
of the form `a of b` runs statement `a` with `input_rows` bound to table `b`.
"""

import re
from pathlib import Path


def statement(name: str) -> str:
    """Return the named SQL statement, including its dependencies."""
    return with_dependencies(_text(name))


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/sql/*.sql"))


def with_dependencies(sql: str, input_rows: str | None = None) -> str:
    """Make a statement runnable by prepending its dependencies as CTEs."""
    shared_ctes = {"input_rows": f"FROM {input_rows}\n"} if input_rows else {}

    def resolve(text: str) -> str:
        local_ctes = {}
        for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for name, table in re.findall(r"(\w+)(?: of (\w+))?", line):
                if table:
                    local_ctes[name] = with_dependencies(_text(name), input_rows=table)
                elif name not in shared_ctes:
                    shared_ctes[name] = resolve(_text(name))
        return _prepend_ctes(local_ctes, text)

    return _prepend_ctes(shared_ctes, resolve(sql))


def _prepend_ctes(ctes: dict[str, str], sql: str) -> str:
    cte_sql = ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})\n" if ctes else sql


def _text(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no statement named {name}")
