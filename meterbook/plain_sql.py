"""Reference DuckDB SQL for the queries, used by the tests to validate the Spark results.

Each package keeps these statements in its ``sql`` folder. They are written for clarity rather than
speed, and use a different approach from the Spark code wherever possible. A ``$name`` placeholder
expands to the statement of that name, as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a reference statement called ``name`` exists."""
    return name in _FILES


def plain_sql(name: str) -> str:
    """Return the fully expanded statement ``name``, which references the input tables by name."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{plain_sql(match[1])})", template)
