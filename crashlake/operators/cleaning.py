"""Cleaning of raw accident reports into a fact table and a location table.

Order matters and follows the extract step it replaces: take the current version of each
report, fill missing precipitation, drop incomplete rows, drop unreadable times, then keep one
report per duplicate key. Every "keep one" is a ``row_number`` over an explicit, unique order,
so results never depend on partitioning. Spark plans ``row_number() = 1`` with a partial
group limit before the shuffle, so a key that holds a large share of the rows (one busy
coordinate) is cut down inside each map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions import contains_any, coordinate_key, is_datetime_text, strip_zip_suffix
from crashlake.schema import FACT_SOURCES, HIGHWAY_KEYWORDS, LOCATION_COLUMNS, REQUIRED_COLUMNS

DUPLICATE_KEY = ["severity", "start_time", "start_lat", "start_lng"]
PLACE_TIME_KEY = ["start_time", "start_lat", "start_lng"]


def keep_first(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order_by``, which must break every tie."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def latest_versions(df: DataFrame, key: str = "report_id", version: str = "reported_at") -> DataFrame:
    """One row per report ID: the latest delivered version (upsert semantics)."""
    return keep_first(df, [key], [F.col(version).desc()])


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace null (and NaN, for doubles) in the named columns."""
    return df.na.fill(values)


def missing_value(df: DataFrame, name: str) -> Column:
    """True when the column is null, or NaN for a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``subset``; other columns may be null."""
    return df.na.drop(how="any", subset=list(subset))


def keep_valid_times(df: DataFrame, columns: Sequence[str] = ("start_time", "end_time")) -> DataFrame:
    """Keep rows whose time texts are all real date-times of the accepted shape."""
    cond = None
    for c in columns:
        ok = is_datetime_text(c)
        cond = ok if cond is None else (cond & ok)
    return df.filter(cond)


def deduplicate(df: DataFrame, most_severe: bool = False, extra_order: Sequence[Column] = ()) -> DataFrame:
    """Keep one report per accident.

    By default the key is (severity, start time text, latitude, longitude) and the lowest
    report ID wins, so reports that differ in severity all survive. With ``most_severe`` the
    key leaves severity out and the most severe report wins, ties to the lowest ID.
    """
    if most_severe:
        return keep_first(
            df, PLACE_TIME_KEY, [F.col("severity").desc(), F.col("report_id").asc(), *extra_order]
        )
    return keep_first(df, DUPLICATE_KEY, [F.col("report_id").asc(), *extra_order])


def to_facts(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project surviving raw rows into the fact table: typed, renamed, key first.

    ``extra`` raw columns are carried after the fact columns unchanged.
    """
    cols = []
    for name, src in FACT_SOURCES:
        if name == "coordinates":
            cols.append(coordinate_key("start_lat", "start_lng").alias(name))
        elif name == "severity":
            cols.append(F.col(src).cast("int").alias(name))
        elif name in ("start_time", "end_time"):
            cols.append(F.col(src).try_cast("timestamp_ntz").alias(name))
        else:
            cols.append(F.col(src).alias(name))
    return df.select(*cols, *extra)


def highway_flag(street: Column | str, keywords: Sequence[str] = HIGHWAY_KEYWORDS) -> Column:
    """'Y' when the street contains a highway keyword (plain substring, any case), else 'N'."""
    return F.when(contains_any(street, keywords), F.lit("Y")).otherwise(F.lit("N"))


def location_columns() -> list[Column]:
    """The location row that a fact with its address gives, key first."""
    made = {"zipcode": strip_zip_suffix("zipcode"), "highway": highway_flag("street")}
    return [made.get(name, F.col(name)).alias(name) for name in LOCATION_COLUMNS]


def build_locations(kept: DataFrame) -> DataFrame:
    """One address row per coordinate key, from its most severe report (ties: lowest ID)."""
    ranked = kept.select(
        coordinate_key("start_lat", "start_lng").alias("coordinates"),
        "severity", "report_id", "street", "city", "county", "state", "zipcode", "timezone",
    )
    winners = keep_first(ranked, ["coordinates"], [F.col("severity").desc(), F.col("report_id").asc()])
    return winners.select(*location_columns())


@dataclass
class CleanedReports:
    """Every stage of one cleaning run, as lazy DataFrames over the same raw input."""

    raw: DataFrame
    latest: DataFrame
    complete: DataFrame
    timed: DataFrame
    kept: DataFrame

    @property
    def facts(self) -> DataFrame:
        return to_facts(self.kept)

    @property
    def locations(self) -> DataFrame:
        return build_locations(self.kept)


def _same(name: str, df: DataFrame) -> DataFrame:
    return df


def clean_reports(
    raw: DataFrame,
    most_severe: bool = False,
    versioned: bool = True,
    tap: Callable[[str, DataFrame], DataFrame] = _same,
    order_by: Sequence[Column] = (),
) -> CleanedReports:
    """Run the cleaning steps over raw reports.

    ``versioned=False`` skips the latest-version step, for input without arrival times.
    ``tap`` sees each stage by name and may wrap it, for example to observe its row count.
    ``order_by`` adds tie-breaks after the report ID in the duplicate step.
    """
    raw = tap("raw", raw)
    latest = tap("latest_versions", latest_versions(raw) if versioned else raw)
    complete = tap(
        "nulls_dropped",
        drop_incomplete(fill_nulls(latest, {"precipitation_in": 0.0}), REQUIRED_COLUMNS),
    )
    timed = tap("times_valid", keep_valid_times(complete))
    kept = tap("deduplicated", deduplicate(timed, most_severe=most_severe, extra_order=order_by))
    return CleanedReports(raw=raw, latest=latest, complete=complete, timed=timed, kept=kept)


def join_locations(facts: DataFrame, locations: DataFrame, columns: Sequence[str] = ("highway", "timezone")) -> DataFrame:
    """Attach location attributes to facts by coordinate key (many-to-one inner join).

    The location table grows with the facts, so no broadcast is forced: adaptive execution
    broadcasts it when its measured size is small and splits the skewed partition of a busy
    coordinate otherwise.
    """
    return facts.join(locations.select("coordinates", *columns), "coordinates", "inner").select(
        *facts.columns, *columns
    )
