"""Reference SQL definitions of each job's output, in the DuckDB dialect.

Each job has a ``.sql`` file next to its code that defines the expected output as simply as
possible, without regard to performance. The tests compare each job against it. A definition
reads the input tables by name. The placeholder ``{name}`` expands to another definition, and
``{name over rows}`` expands to that definition with ``rows`` substituted for the event log.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its references to other definitions."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return re.sub(
        r"\{(\w+)(?: over (\w+))?\}",
        _expand_reference,
        path.read_text(encoding="utf-8"),
    )


def _expand_reference(use: re.Match) -> str:
    name, events_table = use.groups(default="geo_events")
    return (
        "(\n" + re.sub(r"\bgeo_events\b", events_table, load_sql_definition(name)) + ")"
    )
