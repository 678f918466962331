"""Reference implementations of the jobs in plain DuckDB SQL, over views named `shop_<table>`.

The queries favor clarity over performance, and the tests compare each job's output with its query. A file can
reference another as a subquery with `$name`; files that start with an underscore are used only as subqueries.

DuckDB divides decimals as doubles, so an exact ratio is written as an integer division that keeps one extra digit,
followed by `round`.
"""

from importlib.resources import files
from string import Template


def load_statements() -> dict[str, str]:
    """Return the fully expanded SQL statement for each job that has one, keyed by job name."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        name: expand_subqueries(_read_sql_file(name))
        for name in names
        if not name.startswith("_")
    }


def expand_subqueries(sql: str) -> str:
    """Recursively replace each `$name` placeholder with that file's SQL as a subquery."""
    template = Template(sql)
    return template.substitute(
        {
            name: f"(\n{expand_subqueries(_read_sql_file(name))})"
            for name in template.get_identifiers()
        }
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
