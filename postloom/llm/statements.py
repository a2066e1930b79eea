"""DuckDB SQL reference implementations of some corpus jobs, used to cross-check results in tests.

The queries use all-pairs comparisons, so they are only suitable for small tables with unique ids.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query in `<name>.sql`, which reads the input tables as views of the same names."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
