"""Jobs that get more out of delivered reports: accidents told apart across feeds, and missing weather filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.functions import parse_timestamp
from crashlake.operators.cleaning import latest_versions, missing_value
from crashlake.operators.components import connected_components
from crashlake.operators.nearby import link_feeds
from crashlake.operators.readings import fill_readings
from crashlake.plans.base import FACT_SELECT, KEPT_CTES, SURVIVOR_CTES, TIME_OK_SQL, with_ctes
from crashlake.plans.cleaning import run_cleaning
from crashlake.schema import KEPT_COLUMNS
from crashlake.sources.tables import read_reports

READINGS = ["temperature_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_direction", "wind_speed_mph", "weather_condition"]


def match_reports(reports: DataFrame, folder: str) -> DataFrame:
    """Which accident each report describes, with the number of its reports and feeds.

    ``reports`` has one row per ``report_id``, with ``source``, ``start``, ``start_lat`` and ``start_lng``. An accident has the
    lowest ID of its reports. Tables between the steps are written below ``folder``.
    """
    reports.select("report_id", "source", "start", "start_lat", "start_lng").write.parquet(f"{folder}/reports")
    reports = reports.sparkSession.read.parquet(f"{folder}/reports")
    labels = connected_components(link_feeds(reports), folder, "links").withColumnRenamed("node", "report_id")
    labelled = reports.join(labels, "report_id", "left").select("report_id", F.coalesce("component", "report_id").alias("accident_id"), "source")
    accidents = labelled.groupBy("accident_id").agg(F.count("*").alias("reports"), F.size(F.collect_set("source")).alias("sources"))
    return labelled.join(accidents, "accident_id").select("report_id", "accident_id", "reports", "sources")


def match_reports_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of different feeds that describe one accident although time or place differ slightly."""
    latest = latest_versions(read_reports(spark, data_dir)).withColumn("start", parse_timestamp("start_time"))
    return match_reports(latest.where("start IS NOT NULL"), run_folder(spark, "matched"))


def recover_reports_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with accidents whose missing weather was read from other reports of the same station.

    Writes the enlarged fact table and its location table.
    """
    folder = run_folder(spark, "recovered")
    latest = latest_versions(read_reports(spark, data_dir))
    latest = latest.withColumns({x: F.when(~missing_value(latest, x), F.col(x)) for x in READINGS})
    latest.select(*KEPT_COLUMNS, "airport_code", parse_timestamp("start_time").alias("start")).write.parquet(f"{folder}/latest")
    filled = fill_readings(spark.read.parquet(f"{folder}/latest"), READINGS)
    return spark.read.parquet(run_cleaning(spark, filled, folder, versioned=False, extra=["filled"]).facts_path)


# ------------------------------------------------------------------------------ cross-check SQL

MATCHED_REPORTS_SQL = f"""
WITH RECURSIVE {SURVIVOR_CTES.strip()},
placed AS (SELECT report_id, source, CAST(start_time AS TIMESTAMP) AS start, start_lat, start_lng FROM latest WHERE {TIME_OK_SQL('start_time')}),
links AS (
  SELECT a.report_id AS a, b.report_id AS b
  FROM placed a JOIN placed b ON b.start BETWEEN a.start - INTERVAL 10 MINUTE AND a.start + INTERVAL 10 MINUTE AND a.source <> b.source
  WHERE 2 * 6371000 * asin(least(1.0, sqrt(
    pow(sin(radians(b.start_lat - a.start_lat) / 2), 2)
    + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * pow(sin(radians(b.start_lng - a.start_lng) / 2), 2)))) <= 250
),
reached AS (
  SELECT report_id, report_id AS other FROM placed
  UNION
  SELECT r.report_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT r.report_id, min(r.other) AS accident_id, count(*) AS reports, count(DISTINCT p.source) AS sources
FROM reached r JOIN placed p ON r.other = p.report_id GROUP BY 1"""

_NEAREST = """(
  SELECT d.{0} FROM timed_reports d
  WHERE d.airport_code = r.airport_code AND d.{0} IS NOT NULL AND abs(epoch_us(d.start) - epoch_us(r.start)) <= 3600000000
  ORDER BY abs(epoch_us(d.start) - epoch_us(r.start)), d.start, d.report_id LIMIT 1)"""

RECOVERED_FACTS_SQL = with_ctes(
    f"""
timed_reports AS (
  SELECT *, CASE WHEN {TIME_OK_SQL('start_time')} THEN try_cast(start_time AS TIMESTAMP) END AS start FROM main.accident_reports
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC) = 1
),
near AS (SELECT r.*, {', '.join(_NEAREST.format(x) + f' AS near_{x}' for x in READINGS)} FROM timed_reports r),
accident_reports AS (
  SELECT * REPLACE ({', '.join(f'coalesce({x}, near_{x}) AS {x}' for x in READINGS)}),
    {' + '.join(f'CAST({x} IS NULL AND near_{x} IS NOT NULL AS INTEGER)' for x in READINGS)} AS filled
  FROM near
),
""" + KEPT_CTES.strip(),
    f"SELECT {FACT_SELECT}, filled FROM kept",
)
