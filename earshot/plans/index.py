"""Look up plans by name, along with the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from earshot.plans import (
    audits,
    estimates,
    listeners,
    loads,
    music,
    reports,
    steps,
    streams,
    upkeep,
)

_PLAN_MODULES = (
    loads,
    reports,
    steps,
    upkeep,
    audits,
    music,
    listeners,
    streams,
    estimates,
)
_SQL_DIR = resources.files(__package__) / "sql"


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def has_plain_sql(name: str) -> bool:
    """Check whether a plan has reference SQL. Estimates and models cannot be expressed in SQL."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def read_reference_sql(name: str) -> str:
    """Return a plan's reference DuckDB query, which reads views named after the snapshot's tables.

    The query is an independent check of the plan, written for clarity rather than scale.
    """
    preamble, query = (
        (_SQL_DIR / f"{stem}.sql").read_text("utf-8") for stem in ("typed_tables", name)
    )
    return f"{preamble}SELECT * FROM (\n{query})"
