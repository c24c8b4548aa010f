"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import queries as analytics
from playmart.catalog import queries as catalog
from playmart.discovery import queries as discovery
from playmart.models import queries as models
from playmart.plans import queries as plans
from playmart.quality import queries as quality
from playmart.streaming import queries as streaming

# A query takes a SparkSession and a directory of Parquet tables; see `playmart.sources.dataset`.
Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Collect the public functions defined in `modules` that are annotated to return a DataFrame, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if get_type_hints(member)["return"] is DataFrame
    }


QUERIES = discover_queries(
    plans, quality, catalog, analytics, discovery, streaming, models
)
