"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

The queries document the expected results, and the tests compare each job with its query. They read
the input tables as views of the same names. A `$name` placeholder expands to the file `name.sql`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Approximate and randomised results have none."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the SQL query for `name`, recursively expanding its placeholders."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )
