"""DuckDB SQL reference implementations of the queries, used to cross-check the Spark code.

The SQL is deliberately naive: it uses windows over entire keys, self-joins and recursion. Within
a file, the placeholder `{name}` expands to the statement in `name.sql`.
"""

import re
from importlib import resources


class SqlCatalog:
    """Index of the `.sql` files in this package and any additional packages, keyed by name."""

    def __init__(self, *packages: str):
        self._files = {
            file.name.removesuffix(".sql"): file
            for package in (__name__, *packages)
            for file in resources.files(package).iterdir()
            if file.name.endswith(".sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Return the fully expanded statement, which reads views named after the input tables."""
        sql = self._files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: f"(\n{self.statement(match[1])})", sql
        )
