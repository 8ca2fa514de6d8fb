"""Independent reference implementations of the plans, in DuckDB SQL over the input tables.

The statements favour readability over speed. Tests compare each plan with the statement of the
same name. A ``${name}`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return (files(__package__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    template = (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
