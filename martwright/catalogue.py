"""Query registry: the public ``(spark, data_dir)`` functions of the modules listed here, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.audits import queries as audits
from martwright.deliveries import queries as deliveries
from martwright.incremental import queries as incremental
from martwright.models import queries as models
from martwright.plans import queries as plans
from martwright.reports import queries as reports
from martwright.steps import checking, deriving, joining, loading
from martwright.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    deliveries,
    incremental,
    audits,
    reports,
    streaming,
    models,
    loading,
    checking,
    joining,
    deriving,
)


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
