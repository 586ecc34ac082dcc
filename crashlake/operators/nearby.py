"""Accidents that follow another one nearby while it still holds up traffic, and reports of one accident by several feeds."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import groupby
from math import asin, cos, radians, sin, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_MILES = 3958.8
EARTH_METRES = 6_371_000
CELLS_PER_DEGREE = 20  # about 3.5 miles from south to north
# An accident lies in all time slices it touches. Longer ones use longer slices, so none lies in many.
SLICE_HOURS = (6, 480, 43800)
MOST_SLICES = 5
MATCH_CELLS_PER_DEGREE = 50  # about 2200 metres from south to north, so that most places reach into one cell only
MATCH_SLICE_MINUTES = 60


def angle_apart(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Great-circle distance in radians of two places, each a latitude and a longitude in degrees."""
    lat_a, lat_b = radians(a[0]), radians(b[0])
    h = sin((lat_b - lat_a) / 2) ** 2 + cos(lat_a) * cos(lat_b) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * asin(min(1.0, sqrt(h)))


def miles_apart(a: tuple[float, float], b: tuple[float, float]) -> float:
    return EARTH_MILES * angle_apart(a, b)


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def _cells(reach: float, per_degree: int = CELLS_PER_DEGREE) -> tuple[Column, Column]:
    """The rows and columns of map cells that a circle around the place touches, ``reach`` in radians. Columns go around the earth."""
    reach *= 1.000001
    lat = F.radians("start_lat")
    pole = F.abs(lat) + reach >= radians(90)
    wide = F.when(pole, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.lit(sin(reach)) / F.cos(lat)))))
    high = F.degrees(F.lit(reach))

    def span(degrees: Column, reach: Column) -> Column:
        low, top = (F.floor((degrees + sign * reach) * per_degree) for sign in (-1, 1))
        return F.sequence(low, top)

    around = 360 * per_degree
    columns = F.array_distinct(F.transform(span(F.col("start_lng"), wide), lambda x: F.pmod(x, F.lit(around))))
    return span(F.col("start_lat"), high), columns


def _own_cell(per_degree: int = CELLS_PER_DEGREE) -> tuple[Column, Column]:
    return F.floor(F.col("start_lat") * per_degree), F.pmod(F.floor(F.col("start_lng") * per_degree), F.lit(360 * per_degree))


def _follow(batches: Iterator[pa.RecordBatch], miles: float) -> Iterator[pa.RecordBatch]:
    """Go through each cell's time slice in time order.

    Every place keeps a stack of its accidents. Whatever has ended is taken off the top for good, so the top is the
    place's latest accident that still holds up traffic, however many there are.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found: list[tuple] = []
    for _, group in groupby(rows, key=lambda row: row[:4]):
        places: dict[tuple[float, float], list[tuple[int, str, int]]] = {}
        for *_, start, asks, accident, end, lat, lng in group:
            if not asks:
                places.setdefault((lat, lng), []).append((start, accident, end))
                continue
            best = None
            for place, stack in list(places.items()):
                while stack and stack[-1][2] < start:
                    stack.pop()
                if not stack:
                    del places[place]
                elif best is None or (-stack[-1][0], stack[-1][1]) < best[:2]:
                    apart = miles_apart(place, (lat, lng))
                    if apart <= miles:
                        best = -stack[-1][0], stack[-1][1], apart
            if best:
                found.append((accident, best[1], (start + best[0]) / 1e6, best[2]))
        if len(found) > 10000:
            yield _links(found)
            found = []
    yield _links(found)


def _links(found: list[tuple]) -> pa.RecordBatch:
    types = pa.string(), pa.string(), pa.float64(), pa.float64()
    columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(types)]
    return pa.RecordBatch.from_arrays(columns, ["accident_id", "primary_id", "seconds_after", "miles"])


def link_to_earlier(facts: DataFrame, miles: float = 1.0) -> DataFrame:
    """The latest earlier accident within ``miles`` that had not ended when an accident started.

    Accidents are dealt to map cells and time slices: an earlier one to all that it may reach, a later one to its own. So a busy
    place is spread over many tasks by time, links across borders are found, and no pairs are formed.
    Returns ``accident_id``, ``primary_id``, ``seconds_after`` and ``miles`` of each accident that has one.
    """
    times = facts.select("accident_id", _micros("start_time").alias("start"), _micros("end_time").alias("end"), "start_lat", "start_lng")
    lengths = [hours * 3_600_000_000 for hours in SLICE_HOURS]
    level = F.lit(len(lengths) - 1)
    for i in range(len(lengths) - 2, -1, -1):
        level = F.when(F.col("end") - F.col("start") < (MOST_SLICES - 1) * lengths[i], i).otherwise(level)
    length = F.element_at(F.array(*(F.lit(x) for x in lengths)), F.col("level") + 1)
    cell_rows, cell_columns = _cells(miles / EARTH_MILES)
    earlier = (
        times.where("end > start").withColumn("level", level)
        .withColumn("slice", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor(F.col("end") / length))))
        .withColumn("cell_y", F.explode(cell_rows)).withColumn("cell_x", F.explode(cell_columns)).withColumn("asks", F.lit(False))
    )
    own_y, own_x = _own_cell()
    later = (
        times.withColumn("level", F.explode(F.array(*(F.lit(i) for i in range(len(lengths)))))).withColumn("slice", F.floor(F.col("start") / length))
        .withColumn("cell_y", own_y).withColumn("cell_x", own_x).withColumn("asks", F.lit(True))
    )
    group = ["cell_y", "cell_x", "level", "slice"]
    dealt = earlier.unionByName(later).select(*group, "start", "asks", "accident_id", "end", "start_lat", "start_lng")
    # At one moment later accidents come first, as they follow only what started before; then the lowest ID ends up on top.
    ordered = dealt.repartition(*group).sortWithinPartitions(*group, "start", F.desc("asks"), F.desc("accident_id"))
    links = ordered.mapInArrow(lambda batches: _follow(batches, miles), "accident_id string, primary_id string, seconds_after double, miles double")
    nearest = F.min(F.struct("seconds_after", "primary_id", "miles")).alias("link")
    return links.groupBy("accident_id").agg(nearest).select("accident_id", "link.primary_id", "link.seconds_after", "link.miles")


def _match(batches: Iterator[pa.RecordBatch], reach: float, wait: int) -> Iterator[pa.RecordBatch]:
    """Go through each cell's time slice in time order and link each report to earlier ones of other feeds.

    Every place keeps the latest reports of each feed. Once linked to the same report they belong together, and the last of
    them stays in reach longest, so it alone is kept.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found: list[tuple[str, str]] = []
    for _, group in groupby(rows, key=lambda row: row[:3]):
        places: dict[tuple[float, float], dict[str, deque[tuple[int, str]]]] = {}
        for *_, start, report, asks, source, lat, lng in group:
            if not asks:
                places.setdefault((lat, lng), {}).setdefault(source, deque()).append((start, report))
                continue
            for place, feeds in list(places.items()):
                for feed, recent in list(feeds.items()):
                    while recent and recent[0][0] < start - wait:
                        recent.popleft()
                    if not recent:
                        del feeds[feed]
                if not feeds:
                    del places[place]
                elif feeds.keys() != {source} and angle_apart(place, (lat, lng)) <= reach:
                    for feed in feeds.keys() - {source}:
                        found += [(report, other) for _, other in feeds[feed]]
                        feeds[feed] = deque([feeds[feed][-1]])
        if len(found) > 10000:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _pairs(found: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["a", "b"])


def link_feeds(reports: DataFrame, metres: float = 250, minutes: int = 10) -> DataFrame:
    """Links between reports of different feeds that start within ``metres`` and ``minutes`` of each other.

    ``reports`` has ``report_id``, ``source``, ``start`` (a zoneless timestamp), ``start_lat`` and ``start_lng``; rows with a null
    or NaN there have no links. Returns ``a`` and ``b``: not every pair, but enough of them to connect all that belong together.
    So a busy place gives about one link per report, feed and place nearby.
    """
    wait, length, reach = minutes * 60_000_000, MATCH_SLICE_MINUTES * 60_000_000, metres / EARTH_METRES
    usable = reports.select("report_id", "source", _micros("start").alias("start"), "start_lat", "start_lng").na.drop()
    cell_rows, cell_columns = _cells(reach, MATCH_CELLS_PER_DEGREE)
    own_y, own_x = _own_cell(MATCH_CELLS_PER_DEGREE)
    known = (
        usable.withColumn("slice", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((F.col("start") + wait) / length))))
        .withColumn("cell_y", F.explode(cell_rows)).withColumn("cell_x", F.explode(cell_columns)).withColumn("asks", F.lit(False))
    )
    asking = usable.withColumn("slice", F.floor(F.col("start") / length)).withColumn("cell_y", own_y).withColumn("cell_x", own_x).withColumn("asks", F.lit(True))
    group = ["cell_y", "cell_x", "slice"]
    dealt = known.unionByName(asking).select(*group, "start", "report_id", "asks", "source", "start_lat", "start_lng")
    # Most slices of a cell hold reports of one feed only, which cannot have links.
    feeds = Window.partitionBy(*group)
    several = dealt.repartition(*group).withColumns({"first": F.min("source").over(feeds), "last": F.max("source").over(feeds)}).where("first < last")
    ordered = several.select(dealt.columns).sortWithinPartitions(*group, "start", "report_id")
    return ordered.mapInArrow(lambda batches: _match(batches, reach, wait), "a string, b string")
