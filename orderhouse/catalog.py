"""Registry of predefined queries by name. Each takes a Spark session and a snapshot directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderhouse.models import queries as models
from orderhouse.plans import queries as plans
from orderhouse.quality import queries as quality
from orderhouse.reports import queries as reports
from orderhouse.sources import queries as sources
from orderhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, quality, plans, reports, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
