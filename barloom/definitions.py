"""Reference SQL for each job's result, run in DuckDB over views named after the input tables.

The files are in `sql/` directories next to the jobs. They favour clarity over scalability, and the
tests compare each job against its reference query. A file may start with a `-- uses: a, b` line to
query other definitions as tables.
"""

import re
from pathlib import Path


def find_definition_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_definition(name: str) -> str:
    """Return a self-contained query for the definition `name`, with its dependencies as CTEs."""
    files, ctes = find_definition_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text()
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match.group(1).split(", ") if uses_match else []:
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
