"""Reference SQL definitions of the exact results, which the tests compare against the Spark jobs' output.

Each is stored in the ``sql`` directory of the package that computes it. They run on DuckDB over views
named after the feeds, and favor clarity over performance. ``${name}`` references another definition.
"""

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively inlining the definitions it references."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"Found {len(paths)} SQL definitions named {name!r}")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        paths[0].read_text(encoding="utf-8"),
    )
