"""Jobs that prepare figures for dashboards and for planning warnings and crews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.operators.aggregates import map_cell, top_per_group
from crashlake.operators.cleaning import join_locations
from crashlake.operators.features import attach_weather_category
from crashlake.operators.forecast import forecast_counts
from crashlake.plans.analysis import CATEGORY_CTES
from crashlake.plans.base import FACT_CTES, facts as clean_facts, facts_and_locations, joined_facts, weather_lookup, with_ctes
from crashlake.sources.files import write_parquet

DIMENSIONS = ["state", "year", "severity", "weather_category"]
SITUATION = ["cell_y", "cell_x", "weather_category", "start_hour"]
EPOCH = "1970-01-01"


def _micros(since, until):
    return F.timestamp_diff("MICROSECOND", since, until)


def _month() -> Column:
    """The month of a start as a running number."""
    return (F.year("start_time") * 12 + F.month("start_time") - 1).alias("month")


def _month_text() -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month")


def accident_totals(facts: DataFrame) -> DataFrame:
    """Accidents, places and mean duration for every combination of state, year, severity and weather, and all subtotals.

    Facts are first reduced to one row per place and combination. Only those rows are
    repeated for the 16 kinds of subtotal.
    """
    places = facts.groupBy(F.year("start_time").alias("year"), "coordinates", *(x for x in DIMENSIONS if x != "year")).agg(
        F.count("*").alias("facts"), F.sum(_micros(F.col("start_time"), F.col("end_time")).cast("decimal(38,0)")).alias("micros")
    )
    totals = places.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *(F.when(F.grouping(x) == 1, x) for x in DIMENSIONS)).alias("summed_over"),
        F.sum("facts").alias("accidents"), F.count_distinct("coordinates").alias("places"),
        (F.sum("micros").cast("double") / 1e6 / F.sum("facts")).alias("mean_duration_seconds"),
    )
    return totals.where("accidents > 0")


def dashboard_accident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, places and durations by state, year, severity and weather, with every subtotal."""
    joined = join_locations(*facts_and_locations(spark, data_dir), ("state",))
    return accident_totals(attach_weather_category(joined, weather_lookup(spark, data_dir)))


def warnings_caught(facts: DataFrame, months_back: int = 12, warnings: int = 500) -> DataFrame:
    """For every month, how many accidents fell into the situations that were most frequent in the months before it.

    Facts are counted once per month and situation. Each count is then added to the months that look back on it.
    """
    severe = F.count_if(F.col("severity") >= 3).alias("severe")
    counts = facts.groupBy(_month(), *map_cell("start_lat", "start_lng"), "weather_category", F.hour("start_time").alias("start_hour"))
    counts = counts.agg(F.count("*").alias("accidents"), severe)
    path = write_parquet(counts, f"{run_folder(facts.sparkSession, 'situations')}/counts")
    counts = facts.sparkSession.read.parquet(path)
    months = counts.groupBy("month").agg(F.sum("accidents").alias("accidents"), F.sum("severe").alias("severe"))
    months = months.where(F.col("month") - months_back >= F.lit(counts.agg(F.min("month")).first()[0]))
    known = counts.where("weather_category is not null")
    looking_back = known.withColumn("month", F.explode(F.sequence(F.col("month") + 1, F.col("month") + months_back)))
    past = looking_back.groupBy("month", *SITUATION).agg(F.sum("accidents").alias("before"))
    past = past.join(F.broadcast(months.select("month")), "month", "left_semi")  # one row per month
    warned = top_per_group(past, ["month"], warnings, [F.col("before").desc(), *(F.col(x).asc() for x in SITUATION)])
    found = warned.join(known, ["month", *SITUATION], "left").groupBy("month").agg(
        F.count("*").alias("warnings"), F.sum("accidents").alias("caught"), F.sum("severe").alias("severe_caught")
    )
    return months.join(found, "month", "left").na.fill(0, ["warnings", "caught", "severe_caught"]).select(
        _month_text(), F.col("warnings").cast("int").alias("warnings"), "accidents", "caught", "severe", "severe_caught",
        (F.col("caught") / F.col("accidents")).alias("caught_share"),
    )


def backtest_hotspot_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would warnings for the past year's busiest situations have caught the next month's accidents?"""
    return warnings_caught(attach_weather_category(joined_facts(spark, data_dir), weather_lookup(spark, data_dir)))


def cell_forecasts(facts: DataFrame) -> DataFrame:
    """Forecast accidents of each map cell for the last 12 months, beside the real numbers, and for the month after them."""
    counts = facts.groupBy(*map_cell("start_lat", "start_lng"), _month()).agg(F.count("*").alias("n"))
    path = write_parquet(counts, f"{run_folder(facts.sparkSession, 'forecast')}/counts")
    counts = facts.sparkSession.read.parquet(path)
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    forecasts = forecast_counts(counts, ["cell_y", "cell_x"], first or 0, last or 0)
    return forecasts.select(_month_text(), "cell_y", "cell_x", F.col("n").cast("long").alias("accidents"), "expected")


def forecast_cell_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accidents each map cell will see next month, with the forecasts of the past year to judge them by."""
    return cell_forecasts(clean_facts(spark, data_dir))


def active_accidents(facts: DataFrame, area: tuple[str, ...]) -> DataFrame:
    """The greatest number of accidents that hold up traffic at the same time in each area, and the time with any.

    Starts and ends are added up per moment, then within a day. What earlier days left open is
    added from one total per day, so no area's whole history goes through one task.
    """
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    lasting = facts.where("end_time > start_time")
    moments = lasting.select(*area, F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")),
    )).alias("event")).groupBy(*area, "event.at").agg(F.sum("event.change").alias("change")).withColumn("day", F.to_date("at"))
    path = write_parquet(moments, f"{run_folder(facts.sparkSession, 'active')}/moments")
    moments = facts.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*area).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*area, "day").agg(F.sum("change").alias("day_change"))
    days = days.withColumn("open", F.coalesce(F.sum("day_change").over(earlier), F.lit(0))).drop("day_change")
    same = [F.col(f"m.{x}").eqNullSafe(F.col(f"d.{x}")) for x in (*area, "day")]
    joined = moments.alias("m").join(days.alias("d"), same).select("m.*", "open")
    active = F.col("open") + F.sum("change").over(Window.partitionBy(*area, "day").orderBy("at"))
    at = _micros(epoch, F.col("at"))
    turned = F.when((F.col("active") > 0) & (F.col("active") == F.col("change")), -at).when((F.col("active") == 0) & (F.col("change") < 0), at)
    peaks = joined.withColumn("active", active).groupBy(*area).agg(
        F.max(F.struct("active", (-at).alias("before"), "at")).alias("peak"), F.sum(turned.cast("decimal(38,0)")).alias("busy")
    )
    totals = facts.groupBy(*area).agg(F.count("*").alias("accidents"))
    same = [F.col(f"t.{x}").eqNullSafe(F.col(f"p.{x}")) for x in area]
    return totals.alias("t").join(peaks.alias("p"), same, "left").select(
        *(f"t.{x}" for x in area), "accidents", F.coalesce("peak.active", F.lit(0)).alias("peak_active"), F.col("peak.at").alias("peak_start"),
        F.coalesce(F.col("busy").cast("double") / 1e6, F.lit(0.0)).alias("busy_seconds"),
    )


def peak_active_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accidents hold up traffic at the same time in each county, at most."""
    area = ("state", "county")
    return active_accidents(join_locations(*facts_and_locations(spark, data_dir), area), area)


# ------------------------------------------------------------------------------ cross-check SQL

ACCIDENT_TOTALS_SQL = with_ctes(
    CATEGORY_CTES + """,
placed AS (SELECT c.*, l.state, CAST(year(c.start_time) AS INTEGER) AS year FROM categorized c JOIN locations l USING (coordinates))""",
    f"""
SELECT {', '.join(DIMENSIONS)},
  array_to_string(list_filter([{', '.join(f"CASE WHEN grouping({x}) = 1 THEN '{x}' END" for x in DIMENSIONS)}], lambda x: x IS NOT NULL), ',') AS summed_over,
  count(*) AS accidents, count(DISTINCT coordinates) AS places,
  avg(CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 1e6) AS mean_duration_seconds
FROM placed GROUP BY CUBE ({', '.join(DIMENSIONS)}) HAVING count(*) > 0""",
)

WARNINGS_CAUGHT_SQL = with_ctes(
    CATEGORY_CTES + """,
situations AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, CAST(floor(start_lat * 10) AS INTEGER) AS cell_y,
    CAST(floor(start_lng * 10) AS INTEGER) AS cell_x, weather_category, hour(start_time) AS start_hour, severity
  FROM categorized
),
months AS (
  SELECT month, count(*) AS accidents, count(*) FILTER (WHERE severity >= 3) AS severe FROM situations GROUP BY 1
  HAVING month >= (SELECT min(month) FROM situations) + INTERVAL 12 MONTH
),
warned AS (
  SELECT m.month, s.cell_y, s.cell_x, s.weather_category, s.start_hour
  FROM months m JOIN situations s ON s.month < m.month AND s.month >= m.month - INTERVAL 12 MONTH AND s.weather_category IS NOT NULL
  GROUP BY m.month, s.cell_y, s.cell_x, s.weather_category, s.start_hour
  QUALIFY row_number() OVER (PARTITION BY m.month ORDER BY count(*) DESC, s.cell_y, s.cell_x, s.weather_category, s.start_hour) <= 500
),
caught AS (SELECT month, severity FROM situations JOIN warned USING (month, cell_y, cell_x, weather_category, start_hour))""",
    """
SELECT strftime(month, '%Y-%m') AS month, CAST((SELECT count(*) FROM warned w WHERE w.month = m.month) AS INTEGER) AS warnings, accidents,
  (SELECT count(*) FROM caught c WHERE c.month = m.month) AS caught, severe,
  (SELECT count(*) FROM caught c WHERE c.month = m.month AND severity >= 3) AS severe_caught,
  (SELECT count(*) FROM caught c WHERE c.month = m.month) / accidents AS caught_share
FROM months m""",
)

ACTIVE_ACCIDENTS_SQL = with_ctes(
    FACT_CTES + """,
placed AS (SELECT f.*, l.state, l.county FROM facts f JOIN locations l USING (coordinates)),
events AS (
  SELECT state, county, t, sum(d) AS d FROM (
    SELECT state, county, start_time AS t, 1 AS d FROM placed WHERE end_time > start_time
    UNION ALL SELECT state, county, end_time, -1 FROM placed WHERE end_time > start_time
  ) GROUP BY ALL
),
running AS (
  SELECT *, sum(d) OVER w AS active, epoch_us(lead(t) OVER w) - epoch_us(t) AS lasts FROM events WINDOW w AS (PARTITION BY state, county ORDER BY t)
),
peaks AS (
  SELECT state, county, max(active) AS peak_active, sum(lasts) FILTER (WHERE active > 0) / 1e6 AS busy_seconds FROM running GROUP BY ALL
)""",
    """
SELECT p.state, p.county, count(*) AS accidents, CAST(coalesce(any_value(k.peak_active), 0) AS BIGINT) AS peak_active,
  (SELECT min(t) FROM running r WHERE r.state = p.state AND r.county = p.county AND r.active = any_value(k.peak_active)) AS peak_start,
  coalesce(any_value(k.busy_seconds), 0) AS busy_seconds
FROM placed p LEFT JOIN peaks k ON k.state = p.state AND k.county = p.county GROUP BY p.state, p.county""",
)
