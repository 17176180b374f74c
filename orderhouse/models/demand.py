"""Forecast daily product demand as recent level times shop-wide weekday seasonality and growth.

The full history is used, with weights that decay exponentially with age. Weighted medians keep
the forecast robust to outliers such as a bulk order or a day when the shop was closed.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.orders import has_status
from orderhouse.functions.times import date_literal
from orderhouse.runtime import materialize

_WEEK = 7
_RECENCY_WEIGHT_SCALE = 2**30


@dataclass(frozen=True)
class DecayConfig:
    """Time-decay settings for the forecast.

    Attributes:
        level_half_life: Half-life in days of the weights for a product's level.
        pattern_half_life: Half-life in days of the weights for shop-wide seasonality and growth.
        growth_weeks: Lag in weeks over which growth is measured.
    """

    level_half_life: float = 2 * _WEEK
    pattern_half_life: float = 12 * _WEEK
    growth_weeks: int = 8


def daily_units(facts: DataFrame) -> DataFrame:
    """Sum ``units`` by product and order date, counting cancelled orders as zero."""
    units = F.when(has_status("cancelled"), 0).otherwise(F.col("quantity"))
    return facts.groupBy("product_id", "order_date").agg(F.sum(units).alias("units"))


def forecast_demand(
    daily: DataFrame,
    start: date,
    days: int = 4 * _WEEK,
    config: DecayConfig = DecayConfig(),
) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each product with earlier rows in ``daily``.

    Rows dated on or after ``start`` are ignored.
    """
    history = _fill_missing_days(daily, start)
    seasonal_factor = _seasonal_factor(history, config)
    level = _decay_weighted_median(
        F.try_divide("units", seasonal_factor), config.level_half_life
    )
    levels = history.groupBy("product_id").agg(level.alias("level"))
    return levels.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).select(
        "product_id",
        F.date_add(date_literal(start), "day").alias("forecast_date"),
        F.greatest(F.col("level") * seasonal_factor, F.lit(0.0)).alias(
            "forecast_units"
        ),
    )


def backtest_demand(facts: DataFrame, days: int = 4 * _WEEK) -> DataFrame:
    """Hold out the last ``days`` days and return their forecast alongside ``actual_units``."""
    daily = materialize(daily_units(facts), "daily-units")
    last_day = daily.agg(F.max("order_date")).first()[0] or date.max
    forecast = forecast_demand(daily, last_day - timedelta(days=days - 1), days)
    actual = daily.withColumnRenamed("order_date", "forecast_date")
    return forecast.join(actual, ["product_id", "forecast_date"], "left").select(
        "product_id",
        "forecast_date",
        F.zeroifnull("units").alias("actual_units"),
        "forecast_units",
    )


def _fill_missing_days(daily: DataFrame, start: date) -> DataFrame:
    """Zero-fill each product's units from its first day to day -1, the day before ``start``."""
    day = F.col("day")
    history = daily.withColumn(
        "day", F.datediff("order_date", date_literal(start))
    ).filter(day < 0)
    first_days = history.groupBy("product_id").agg(F.min(day).alias("first_day"))
    date_spine = first_days.withColumn(
        "day", F.explode(F.sequence("first_day", F.lit(-1)))
    )
    return date_spine.join(history, ["product_id", "day"], "left").select(
        "product_id", "day", F.zeroifnull("units").alias("units")
    )


def _decay_weighted_median(value: Column, half_life: float) -> Column:
    weight = F.greatest(
        F.ceil(_RECENCY_WEIGHT_SCALE * F.pow(2, F.col("day") / half_life)), F.lit(1)
    )
    return F.percentile(value, 0.5, weight)


def _seasonal_factor(history: DataFrame, config: DecayConfig) -> Column:
    """Estimate the multiplier for each ``day`` across all products: weekday index times growth.

    The weekday index is the typical ratio of that weekday's units to the weekly median. Growth is
    estimated by comparing each day with the same weekday ``config.growth_weeks`` weeks earlier.
    """
    day = F.col("day")
    weekday = F.pmod(day, F.lit(_WEEK))
    week_median = F.percentile("units", 0.5).over(
        Window.partitionBy(F.floor(day / _WEEK))
    )
    lag_weeks = config.growth_weeks
    lagged_units = F.lag("units", lag_weeks).over(
        Window.partitionBy(weekday).orderBy(day)
    )
    daily_totals = history.groupBy(day).agg(F.sum("units").alias("units"))
    ratios = daily_totals.select(
        day,
        F.try_divide("units", week_median).alias("index"),
        (F.log(F.try_divide("units", lagged_units)) / (lag_weeks * _WEEK)).alias(
            "growth"
        ),
    )
    metrics = [
        F.col("growth"),
        *(F.when(weekday == n, F.col("index")) for n in range(_WEEK)),
    ]
    medians = (
        _decay_weighted_median(metric, config.pattern_half_life) for metric in metrics
    )
    daily_growth, *weekday_indices = ratios.agg(*medians).first()

    weekday_indices = [1.0 if index is None else index for index in weekday_indices]
    return F.get(F.lit(weekday_indices), weekday) * F.exp((daily_growth or 0.0) * day)
