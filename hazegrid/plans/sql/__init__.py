"""Reference implementations of the queries in plain DuckDB SQL, written row by row and not optimised for scale.

The tests compare the Spark jobs against these statements. Each file defines one relation and may reference others by
file name. A `$name` placeholder inlines a file that reads the `points` relation in scope at the placeholder.
"""

import re
from importlib.resources import files
from string import Template

RELATIONS = {
    file.name.removesuffix(".sql"): file.read_text("utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def statement(name: str) -> str:
    """Build a self-contained query for the relation `name` over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in RELATIONS and relation not in ctes:
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", RELATIONS[relation]):
                add_cte(dependency)
            ctes[relation] = (
                f"{relation} AS (\n{Template(RELATIONS[relation]).safe_substitute(RELATIONS)})"
            )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
