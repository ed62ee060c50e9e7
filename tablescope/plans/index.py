"""Discovery of built-in reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablescope.plans import (
    cleaning,
    clusters,
    features,
    intake,
    joins,
    matching,
    models,
    portfolios,
    prices,
    series,
    statements,
    summaries,
    text,
)

Report = Callable[[SparkSession, str], DataFrame]

_TABLE_OPERATION_MODULES = (intake, cleaning, joins, matching, summaries, series)
_DOMAIN_MODULES = (statements, prices, portfolios, features, clusters, models, text)
_REPORT_SIGNATURE = {"spark": SparkSession, "folder": str, "return": DataFrame}


def discover_reports() -> dict[str, Report]:
    """Return the public `(spark, folder) -> DataFrame` functions defined in the report modules, keyed by name."""
    return {
        name: func
        for module in (*_TABLE_OPERATION_MODULES, *_DOMAIN_MODULES)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and func.__annotations__ == _REPORT_SIGNATURE
        and name[0] != "_"
    }
