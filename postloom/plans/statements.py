"""Reference queries in plain DuckDB SQL, used by the tests to verify the jobs' results.

The queries follow the default posting rules, read the input tables as views of the same names,
and favor obvious correctness over performance.
"""

from importlib.resources import files


def load_query(name: str) -> str:
    """The complete query in `<name>.sql`, for a name such as `audit/rejected_lines`."""
    return with_common_views(_read(name))


def with_common_views(query: str) -> str:
    """Prepend the view definitions in `common_views.sql` to a query that uses them."""
    return f"{_read('common_views')}\nSELECT * FROM (\n{query}\n)"


def _read(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
