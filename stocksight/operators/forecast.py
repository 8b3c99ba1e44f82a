"""Daily sales forecasts per store and item, and how far they are from what was sold.

A series is one item name in one store, NULL being a name like others.  Rows are
those of real stores with date, store_name, name, sku and sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.operators.silver import rolling_adc

SERIES = ["store_name", "name"]


def _between(first: dt.date, days: int) -> Column:
    return F.col("date").between(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))


def _beside(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Rows with the values that `levels` has for their series."""
    a, b = rows.alias("a"), levels.alias("b")
    same = (F.col("a.store_name") == F.col("b.store_name")) & F.col("a.name").eqNullSafe(F.col("b.name"))
    return a.join(b, same).select("a.*", *(f"b.{c}" for c in levels.columns if c not in SERIES))


def typical_sales(past: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """Per series, the median sales of its last rows, one column `last_n` for each n of `spans`.

    The median is a value that occurred.  No more than the longest span of a
    series leaves a map task.
    """
    newest = Window.partitionBy(*SERIES).orderBy(F.col("date").desc(), F.col("sku").desc_nulls_first())
    recent = past.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= max(spans))
    return recent.groupBy(*SERIES).agg(*(
        F.expr(f"percentile_disc(0.5) within group (order by if(age <= {n}, sales, null))").alias(f"last_{n}") for n in spans))


def best_span(past: DataFrame, cutoff: dt.date, days: int, spans: tuple[int, ...]) -> int:
    """How many rows to look back: what would have served best in the `days` days before the cutoff, else the most."""
    start = cutoff - dt.timedelta(days=days)
    tried = _beside(past.where(_between(start, days)), typical_sales(past.where(F.col("date") < F.lit(start)), spans))
    errors = tried.agg(*(F.avg(F.abs(F.col("sales") - F.col(f"last_{n}"))) for n in spans)).first()
    return min(zip(errors, spans), key=lambda e: e[0])[1] if errors[0] is not None else max(spans)


def forecast_sales(rows: DataFrame, cutoff: dt.date, days: int = 28, spans: tuple[int, ...] = (28, 112, 364)) -> DataFrame:
    """What each series is expected to sell on each of the `days` days from the cutoff on, if it is reported that day.

    Daily sales scatter widely around a level that moves slowly, so the median of a
    long stretch is nearer than the mean of a week.  How long a stretch is learned
    from the days just before the cutoff; later rows are not read.
    """
    past = rows.where((F.col("date") < F.lit(cutoff)) & F.col("sales").isNotNull())
    level = f"last_{best_span(past, cutoff, days, spans)}"
    coming = F.sequence(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=days - 1)))
    return typical_sales(past, spans).select(*SERIES, F.explode(coming).alias("date"), F.col(level).alias("forecast"))


def forecast_error(rows: DataFrame, forecasts: DataFrame, cutoff: dt.date, days: int = 28) -> DataFrame:
    """One row: mean distance of sales after the cutoff from the forecast and from the last 7-row average before it."""
    order = F.struct("date", F.col("sku").isNull(), "sku")
    averages = rolling_adc(rows.where(F.col("date") < F.lit(cutoff))).where("adc_7_days is not null")
    averages = averages.groupBy(*SERIES).agg(F.max_by("adc_7_days", order).alias("recent_average"))
    level = forecasts.where(F.col("date") == F.lit(cutoff)).select(*SERIES, "forecast")  # the same for all its days
    sold = _beside(_beside(rows.where(_between(cutoff, days) & F.col("sales").isNotNull()), level), averages)
    distance = lambda c: F.avg(F.abs(F.col("sales") - F.col(c)))
    return sold.agg(F.count("*").alias("rows"), distance("forecast").alias("forecast_error"), distance("recent_average").alias("recent_average_error"))
