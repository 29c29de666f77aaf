"""Registry of built-in queries by name. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from turnmeter.insights import queries as insights
from turnmeter.jobs import queries as jobs
from turnmeter.learning import queries as learning
from turnmeter.linking import queries as linking
from turnmeter.plans import queries as plans
from turnmeter.sources import queries as sources
from turnmeter.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, sources, linking, jobs, streaming, insights, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and inspect.signature(function).return_annotation is DataFrame
}
