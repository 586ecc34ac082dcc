"""Missing readings of a station, taken from the nearest time at which it delivered them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("start"))


def near_lacking(reports: DataFrame, lacks: Column, minutes: int, station: str) -> DataFrame:
    """The reports whose station has one that ``lacks`` something in the same slice of time or a neighbouring one: no others can help."""
    own = F.floor(_micros() / (minutes * 60_000_000))
    wanted = reports.where(lacks).select(station, F.explode(F.array(own - 1, own, own + 1)).alias("slice")).distinct()
    return reports.withColumn("slice", own).join(wanted, [station, "slice"], "left_semi").select(*reports.columns)


def nearest_readings(delivered: DataFrame, readings: Sequence[str], minutes: int = 60, station: str = "airport_code") -> DataFrame:
    """What each station read at, or nearest to, each of its times, within ``minutes``.

    ``delivered`` has a row per report: ``report_id``, the station, ``start`` (a zoneless timestamp) and the readings. Of reports
    at one time the lowest ID that holds a reading gives it; of two equally near times the earlier one does.
    Returns the station, ``start`` and ``near_<reading>`` for every time of a station.

    Reports are reduced to one row per station and time first. Windows then span one slice of time and its neighbours, so a
    station with many reports is spread over many tasks.
    """
    length = minutes * 60_000_000
    times = delivered.groupBy(station, "start").agg(*(F.min_by(x, F.when(F.col(x).isNotNull(), F.col("report_id"))).alias(x) for x in readings))
    own = F.floor(F.col("at") / length)
    dealt = times.withColumn("at", _micros()).withColumn("slice", F.explode(F.array(own - 1, own, own + 1)))
    # Both windows grow row by row. One that reached from each row to the end would be gone through anew for every row.
    until, since = (Window.partitionBy(station, "slice").orderBy(x).rowsBetween(Window.unboundedPreceding, 0) for x in ("at", F.desc("at")))

    def nearest(reading: str) -> Column:
        known = F.when(F.col(reading).isNotNull(), F.struct("at", F.col(reading).alias("value")))
        before, after = (F.last(known, ignorenulls=True).over(x) for x in (until, since))
        back, ahead = F.col("at") - before["at"], after["at"] - F.col("at")
        return (
            F.when((back <= length) & (ahead.isNull() | (back <= ahead)), before["value"]).when(ahead <= length, after["value"]).alias(f"near_{reading}")
        )

    return dealt.select(station, "start", "slice", own.alias("own"), *map(nearest, readings)).where("slice = own").drop("slice", "own")


def fill_readings(reports: DataFrame, readings: Sequence[str], minutes: int = 60, station: str = "airport_code") -> DataFrame:
    """Fill missing readings of reports from their station's nearest ones; ``filled`` counts how many of a report's were.

    ``reports`` is read several times, so it should be a stored table. Rows without a station or a ``start`` neither give nor take.
    """
    placed = F.col(station).isNotNull() & F.col("start").isNotNull()
    lacks = placed & F.greatest(*(F.col(x).isNull() for x in readings))
    near = nearest_readings(near_lacking(reports.where(placed), lacks, minutes, station), readings, minutes, station)
    taken = reports.where(lacks).join(near, [station, "start"], "left")
    filled = sum((F.col(x).isNull() & F.col(f"near_{x}").isNotNull()).cast("int") for x in readings)
    mended = taken.withColumn("filled", filled).withColumns({x: F.coalesce(x, f"near_{x}") for x in readings})
    return mended.select(*reports.columns, "filled").union(reports.where(~lacks).withColumn("filled", F.lit(0)))
