"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bondsieve.queries import (
    academic,
    dealers,
    deliveries,
    enhanced,
    market,
    models,
    prices,
    quality,
    releases,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOBS = (deliveries, academic, enhanced, prices, releases, streams)
_STUDIES = (quality, dealers, market, models)

QUERIES: dict[str, Query] = {
    name: query
    for module in (*_JOBS, *_STUDIES)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
