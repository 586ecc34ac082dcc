"""Forecasts of monthly counts for many series at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS = (12, 3)  # months of the two recent means
CAUTION = 0.01  # weight of the long-run mean as first guess, as a share of all squared counts


def past_means(counts: DataFrame, series: Sequence[str], first: int, last: int) -> DataFrame:
    """A row per series and month from the one after its first count to the month after ``last``.

    ``counts`` has ``month`` (a running number) and ``n`` for months with counts. ``past`` holds what earlier months tell:
    the mean since ``first``, the means of recent months and the count a year before.
    """
    months = counts.groupBy(*series).agg(F.min("month").alias("start")).withColumn("month", F.explode(F.sequence("start", F.lit(last + 1))))
    filled = months.join(counts, [*series, "month"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("double"))
    order = Window.partitionBy(*series).orderBy("month")
    age = F.greatest(F.lit(1), F.col("month") - first)

    def mean(months: int | None) -> Column:
        start = Window.unboundedPreceding if months is None else -months
        return F.coalesce(F.sum("n").over(order.rowsBetween(start, -1)), F.lit(0.0)) / (age if months is None else F.least(age, F.lit(months)))

    year_before = F.when(age >= 12, F.coalesce(F.lag("n", 12).over(order), F.lit(0.0))).otherwise(mean(None))
    known = filled.withColumn("past", F.array(mean(None), *map(mean, SPANS), year_before))
    return known.where("month > start").select(*series, "month", F.when(F.col("month") <= last, F.col("n")).alias("n"), "past")


def forecast_counts(counts: DataFrame, series: Sequence[str], first: int, last: int, months: int = 12) -> DataFrame:
    """Forecast the last ``months`` months and the one after them, each from earlier months only.

    A forecast weighs what the past tells. The weights are those that would have fitted all series best, by least
    squares, in the months before; with little to learn from they stay near the long-run mean. Only sums of
    products, a few for each month, reach Spark's driver. ``counts`` is read twice, so it should be a stored table.
    Returns the series, ``month``, ``n`` (null after ``last``) and ``expected``.
    """
    table = past_means(counts, series, first, last)
    width = len(SPANS) + 2
    cells = [F.get("past", F.lit(i)) for i in range(width)]
    products = [F.sum(a * b) for a in cells for b in [*cells, F.col("n")]]
    sums = {month: np.array(x).reshape(width, width + 1) for month, *x in table.where(F.col("month") <= last).groupBy("month").agg(*products).collect()}
    guess, weights = np.eye(width)[0], []
    for month in range(last - months + 1, last + 2):
        seen = sum((x for earlier, x in sums.items() if earlier < month), np.zeros((width, width + 1)))
        caution = CAUTION * np.trace(seen[:, :width]) + 1
        weights.append((month, np.linalg.solve(seen[:, :width] + caution * np.eye(width), seen[:, width] + caution * guess).tolist()))
    weighed = table.join(F.broadcast(table.sparkSession.createDataFrame(weights, "month int, weights array<double>")), "month")
    expected = F.aggregate(F.zip_with("past", "weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return weighed.select(*series, "month", "n", F.greatest(F.lit(0.0), expected).alias("expected"))
