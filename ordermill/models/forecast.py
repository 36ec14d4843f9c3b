"""Daily demand forecasts per category, using a level, a damped trend and multiplicative weekly seasonality.

The model is fitted in closed form using aggregations. The first reduces the data to one row per category and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import date_of
from ordermill.operators.sales import with_category

# The level tracks recent weeks; the trend and weekly seasonality need more history.
_LEVEL_HALF_LIFE_DAYS = 14
_PATTERN_HALF_LIFE_DAYS = 180
# History length at which the trend is shrunk by 50%.
_TREND_SHRINKAGE_DAYS = 90


def forecast_demand(
    orders: DataFrame, inventory: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily orders per category for ``horizon_days`` from ``start_date``, alongside the actuals to date.

    The model is fitted only on sales before ``start_date``.
    """
    day = F.datediff(date_of("sold_at"), F.lit(start_date)).alias("day")
    counts = with_category(orders.select("product_id", day), inventory)
    counts = counts.groupBy("category", "day").agg(F.count("*").alias("orders"))
    series = _fill_calendar(counts, horizon_days)
    return (
        _fit_forecast(series)
        .filter(F.col("day") >= 0)
        .select(
            "category",
            F.date_add(F.lit(start_date), "day").alias("order_date"),
            F.col("orders").alias("actual_orders"),
            "forecast_orders",
        )
    )


def _fill_calendar(counts: DataFrame, horizon_days: int) -> DataFrame:
    """Zero-fill missing days from each category's first sale to the end of the forecast horizon.

    Categories with no sales before day 0 are dropped.
    """
    day_window = Window.partitionBy("category").orderBy("day")
    intervals_df = counts.filter(F.col("day") < horizon_days).withColumns(
        {
            "first_day": F.min("day").over(day_window),
            "next_day": F.lead("day", default=horizon_days).over(day_window),
        }
    )
    filled_df = intervals_df.filter(F.col("first_day") < 0).select(
        "category",
        "orders",
        F.posexplode(F.sequence("day", F.col("next_day") - 1)).alias("step", "day"),
    )
    return filled_df.select(
        "category",
        "day",
        F.when(F.col("step") == 0, F.col("orders")).otherwise(0).alias("orders"),
    )


def _fit_forecast(series: DataFrame) -> DataFrame:
    """Add ``forecast_orders``. To avoid data leakage, days from 0 on have no weight and weeks are aligned to day 0."""
    day = F.col("day").cast("double")
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", F.pmod("day", F.lit(7)))
    week_window = Window.partitionBy("category", F.floor(day / 7))

    def ewma(value: Column, half_life: int, window=category_window) -> Column:
        weight = F.when(day < 0, F.pow(2, day / half_life))
        return F.try_divide(
            F.sum(value * weight).over(window), F.sum(weight).over(window)
        )

    # Add-one smoothing keeps the seasonal factor near 1 for low-volume categories.
    orders = F.col("orders")
    seasonality = (ewma(orders, _PATTERN_HALF_LIFE_DAYS, weekday_window) + 1) / (
        ewma(orders, _PATTERN_HALF_LIFE_DAYS) + 1
    )
    series = series.withColumn("rhythm", F.coalesce(seasonality, F.lit(1.0)))

    # Clip each day to a range around its weekly median so that promotions and outages do not shift the level.
    deseasonalized = orders / F.col("rhythm")
    median = F.col("typical")
    tolerance = 1 + 3 * F.sqrt(median) + median / 10
    series = series.withColumn("typical", F.median(deseasonalized).over(week_window))
    series = series.withColumn(
        "demand",
        F.greatest(median - tolerance, F.least(median + tolerance, deseasonalized)),
    )

    demand = F.col("demand")
    series = series.withColumn("centred_day", day - ewma(day, _PATTERN_HALF_LIFE_DAYS))
    centred_day = F.col("centred_day")
    # Adding 1 to the denominator keeps the slope finite when there is only one day of history.
    slope = ewma(centred_day * demand, _PATTERN_HALF_LIFE_DAYS) / (
        ewma(centred_day * centred_day, _PATTERN_HALF_LIFE_DAYS) + 1
    )
    history_days = -F.min(day).over(category_window)
    trend = (
        slope
        * history_days
        / (history_days + _TREND_SHRINKAGE_DAYS)
        * (day - ewma(day, _LEVEL_HALF_LIFE_DAYS))
    )
    base_forecast = F.greatest(ewma(demand, _LEVEL_HALF_LIFE_DAYS) + trend, F.lit(0.0))
    return series.withColumn("forecast_orders", base_forecast * F.col("rhythm"))
