"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the input tables as views named after them.  A
line ``-- with <name>`` stands for the common table expressions that
``shared/<name>.sql`` holds for several queries.  The test suite compares the
Spark queries with these statements.
"""

import re
from importlib import resources


def load_oracles() -> dict[str, str]:
    """Map of query name to its reference SQL."""
    folder = resources.files(__package__)
    shared = lambda m: (folder / "shared" / f"{m[1]}.sql").read_text(encoding="utf-8")
    return {
        f.name[: -len(".sql")]: re.sub(r"(?m)^-- with (\w+)\n", shared, f.read_text(encoding="utf-8"))
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
