"""Look up queries by name, along with the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from pricestrata.queries import (
    audits,
    boosted,
    bounds,
    evaluation,
    features,
    grades,
    layers,
    linear,
    loading,
    model_steps,
    monitoring,
    nightly,
    portfolio,
    streams,
    table_steps,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    audits,
    layers,
    bounds,
    features,
    evaluation,
    linear,
    boosted,
    grades,
    portfolio,
    monitoring,
    nightly,
    streams,
    table_steps,
    model_steps,
)
_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(name: str) -> str | None:
    """Return the reference DuckDB SQL for query ``name``, or ``None`` if there is none.

    The SQL runs against the input tables. A file's ``-- uses:`` line lists the other SQL files
    it depends on, which are prepended as common table expressions.
    """
    if not (_SQL_FOLDER / f"{name}.sql").is_file():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_sql_dependencies(dependency)
    return ctes | {name: sql}
