"""Estimate each model's effective token prices from billed messages."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS, to_ddl
from turnmeter.functions.measures import (
    PRICE_COLUMNS,
    TOKENS_PER_PRICE,
    is_event_type,
    list_cost,
)
from turnmeter.operators.joins import lookup_join
from turnmeter.sources.tables import SCHEMAS
from turnmeter.storage.table import Table


def price_table(spark: SparkSession, path: str) -> Table:
    """Return the table of learned prices, a drop-in replacement for the list prices in any report."""
    return Table(spark, path, SCHEMAS["model_prices"])


def learn_prices(events: DataFrame, path: str) -> DataFrame:
    """Fit and store each model's non-negative least-squares prices, and return them with their RMSE."""
    cost = F.col("cost_usd")
    billed = events.filter(
        is_event_type("message")
        & F.col("model").isNotNull()
        & (cost > 0)
        & (cost < float("inf"))
    )
    prices = price_table(events.sparkSession, path).replace(_fit_prices(billed)).read()
    return (
        lookup_join(billed, prices, "model", spread_by="event_id")
        .groupBy("model")
        .agg(
            F.count("*").alias("messages"),
            *(F.first(price).alias(price) for price in PRICE_COLUMNS.values()),
            F.sqrt(F.avg(F.pow(list_cost() - cost, 2))).alias("rmse_usd"),
        )
    )


def _fit_prices(billed: DataFrame) -> DataFrame:
    """Aggregate each model's normal equations (20 sums), then solve for its four prices on the executors."""
    features = [F.col(counter) / TOKENS_PER_PRICE for counter in COUNTERS]
    normal_equations = billed.groupBy("model").agg(
        F.array(
            *(F.sum(left * right) for left in features for right in features)
        ).alias("gram"),
        F.array(*(F.sum(feature * F.col("cost_usd")) for feature in features)).alias(
            "moments"
        ),
    )
    price_columns = list(PRICE_COLUMNS.values())
    dim = len(PRICE_COLUMNS)

    def solve_nnls(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Solve NNLS by trying every subset of prices, since the optimum is the unconstrained fit of one subset."""
        scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
        gram, moments = gram / np.outer(scale, scale), moments / scale
        candidates = [np.zeros(dim)]
        for subset in (
            list(indices)
            for size in range(1, dim + 1)
            for indices in combinations(range(dim), size)
        ):
            coef = np.zeros(dim)
            coef[subset] = np.linalg.lstsq(
                gram[np.ix_(subset, subset)], moments[subset], rcond=1e-13
            )[0]
            candidates.append(np.maximum(coef, 0))
        return (
            min(candidates, key=lambda coef: coef @ gram @ coef - 2 * coef @ moments)
            / scale
        )

    def solve_batches(batches):
        for batch in batches:
            prices = [
                solve_nnls(gram.reshape(dim, dim), b)
                for gram, b in zip(batch["gram"], batch["moments"])
            ]
            yield batch[["model"]].assign(
                **dict(zip(price_columns, np.reshape(prices, (-1, dim)).T))
            )

    return normal_equations.mapInPandas(solve_batches, to_ddl(SCHEMAS["model_prices"]))
