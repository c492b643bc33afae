"""Catalog of all queries that run against a directory of input tables, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "mart",
    "plans",
    "legacy",
    "audit",
    "quality",
    "kpi",
    "workforce",
    "journeys",
    "demand",
    "callers",
    "models",
    "users",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's ``queries`` module; each takes a session and data directory first."""
    module = importlib.import_module(f"ringledger.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
