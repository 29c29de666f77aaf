"""Forecast each project's daily token usage for the next week from its trend and weekly seasonality."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.measures import is_event_type, sum_or_zero, tokens
from turnmeter.functions.times import day_literal, day_of
from turnmeter.plans.parameters import filter_by_date_range

# Forecasts below this threshold are reported as zero.
NEGLIGIBLE_TOKENS = 0.001


def forecast_tokens(events: DataFrame, first_day: date, weeks: int = 8) -> DataFrame:
    """Forecast seven days starting at ``first_day``, using the preceding ``weeks`` weeks of history.

    Fits an intercept per weekday and a shared slope by least squares. Over whole weeks the
    closed-form solution is linear in the token counts, so days without messages need no rows and a
    single aggregation is sufficient.
    """
    if weeks < 2:
        raise ValueError(f"a trend needs at least 2 weeks, not {weeks}")
    start = day_literal(first_day)
    day_index = F.datediff(day_of(), start) + 7 * weeks
    mean_week = (weeks - 1) / 2
    sum_of_squares = 7 * sum((week - mean_week) ** 2 for week in range(weeks))
    cutoff = datetime.combine(first_day, time.min)
    coefficients = (
        filter_by_date_range(
            events.filter(is_event_type("message")),
            cutoff - timedelta(weeks=weeks),
            cutoff,
        )
        .groupBy("project")
        .agg(
            F.array(
                *(
                    sum_or_zero(F.when(day_index % 7 == weekday, tokens())) / weeks
                    for weekday in range(7)
                )
            ).alias("levels"),
            (
                F.sum((F.floor(day_index / 7) - mean_week) * tokens()) / sum_of_squares
            ).alias("weekly_slope"),
        )
    )
    prediction = F.col("level") + F.col("weekly_slope") * (weeks - mean_week)
    return coefficients.select(
        "project", "weekly_slope", F.posexplode("levels").alias("offset", "level")
    ).select(
        "project",
        F.date_add(start, "offset").alias("forecast_day"),
        F.when(prediction >= NEGLIGIBLE_TOKENS, prediction)
        .otherwise(0.0)
        .alias("forecast_tokens"),
    )
