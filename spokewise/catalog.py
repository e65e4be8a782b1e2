"""Registry of built-in queries by name. Each takes a Spark session and a delivery folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokewise.curation import queries as curation
from spokewise.models import queries as models
from spokewise.plans import queries as plans
from spokewise.quality import queries as quality
from spokewise.recipes import (
    aggregating,
    combining,
    deriving,
    filtering,
    ordering,
    saving,
)
from spokewise.reports import queries as reports
from spokewise.sources import queries as sources
from spokewise.streaming import queries as streaming

_RECIPE_MODULES = (filtering, deriving, combining, aggregating, ordering, saving)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        sources,
        curation,
        reports,
        quality,
        plans,
        streaming,
        models,
        *_RECIPE_MODULES,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
