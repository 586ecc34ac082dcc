"""Cleaning jobs: raw reports to the stored fact and location tables, and the checks around it.

``run_cleaning`` is the production job: one pass over the raw reports writes the surviving
rows once (cutting lineage), then the fact table, the location table and the per-stage row
counts, which are collected with ``observe`` while the data flows instead of by extra scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.functions import coordinate_key, is_datetime_text
from crashlake.operators.cleaning import (
    DUPLICATE_KEY,
    PLACE_TIME_KEY,
    build_locations,
    clean_reports,
    missing_value,
    to_facts,
)
from crashlake.plans.base import (
    FACT_CTES,
    FACT_SELECT,
    PRESENT_SQL,
    SURVIVOR_CTES,
    TIME_OK_SQL,
    cleaned,
    joined_facts,
    with_ctes,
    written_kept,
)
from crashlake.schema import FACT_COLUMNS, KEPT_COLUMNS, RAW_NAMES, REQUIRED_COLUMNS
from crashlake.sources.files import write_parquet, write_report
from crashlake.sources.tables import read_reports
from crashlake.streaming.reports import LatestVersions

STAGE_NAMES = ["raw", "latest_versions", "nulls_dropped", "times_valid", "deduplicated", "locations"]


@dataclass
class CleaningRun:
    facts_path: str
    locations_path: str
    kept_path: str
    stage_counts: dict[str, int]


def run_cleaning(
    spark: SparkSession, raw: DataFrame, out_dir: str, most_severe: bool = False, versioned: bool = True,
    order_by=(), extra: Sequence[str] = (),
) -> CleaningRun:
    """Clean raw reports and write ``accidents`` and ``accident_location`` under ``out_dir``.

    ``extra`` columns of the reports follow the fact columns.
    """
    observations = {name: Observation(name) for name in STAGE_NAMES}

    def tap(name: str, df: DataFrame) -> DataFrame:
        return df.observe(observations[name], F.count(F.lit(1)).alias("rows"))

    c = clean_reports(raw, most_severe=most_severe, versioned=versioned, tap=tap, order_by=order_by)
    kept_path = write_parquet(c.kept.select(*KEPT_COLUMNS, *extra), f"{out_dir}/kept_reports")
    kept = spark.read.parquet(kept_path)
    facts_path = write_parquet(to_facts(kept, extra).select(*FACT_COLUMNS, *extra), f"{out_dir}/accidents")
    locations_path = write_parquet(
        tap("locations", build_locations(kept)), f"{out_dir}/accident_location"
    )
    counts = {name: int(observations[name].get["rows"]) for name in STAGE_NAMES}
    write_report(spark, f"{out_dir}/stage_counts.json", counts)
    return CleaningRun(facts_path, locations_path, kept_path, counts)


def clean_accident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: one row per accident after versioning, null, time and duplicate rules."""
    run = run_cleaning(spark, read_reports(spark, data_dir), run_folder(spark, "clean"))
    return spark.read.parquet(run.facts_path)


def build_accident_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table: one address per coordinate key, from its most severe fact."""
    run = run_cleaning(spark, read_reports(spark, data_dir), run_folder(spark, "clean"))
    return spark.read.parquet(run.locations_path)


def deduplicate_reports_most_severe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts where reports at the same time and place collapse to the most severe one."""
    return cleaned(spark, data_dir, most_severe=True).facts


def read_joined_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to their location row, adding the location's highway flag and timezone."""
    return joined_facts(spark, data_dir)


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count after each cleaning stage, from raw input to the location table."""
    counts = run_cleaning(spark, read_reports(spark, data_dir), run_folder(spark, "clean")).stage_counts
    rows = [(number, name, counts[name]) for number, name in enumerate(STAGE_NAMES)]
    return spark.createDataFrame(rows, "stage_no int, stage string, row_count long")


def count_distinct_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readable, complete reports there are and how many distinct duplicate keys."""
    timed = cleaned(spark, data_dir).timed
    return timed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(*[F.col(k) for k in DUPLICATE_KEY]).alias("distinct_keys"),
    ).withColumn("removed", F.col("row_count") - F.col("distinct_keys"))


def conflicting_severity_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents at one time and place reported with more than one severity."""
    timed = cleaned(spark, data_dir).timed
    return (
        timed.groupBy(*PLACE_TIME_KEY)
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.array_sort(F.collect_set(F.col("severity").cast("int"))).alias("severities"),
            F.array_sort(F.collect_list("report_id")).alias("report_ids"),
        )
        .filter(F.size("severities") > 1)
    )


def location_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate keys whose facts disagree on street or city text, with the street kept."""
    kept = written_kept(spark, data_dir)
    per_place = (
        kept.groupBy(coordinate_key("start_lat", "start_lng").alias("coordinates"))
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.array_sort(F.collect_set("street")).alias("streets"),
            F.array_sort(F.collect_set("city")).alias("cities"),
        )
        .filter((F.size("streets") > 1) | (F.size("cities") > 1))
    )
    kept_street = build_locations(kept).select("coordinates", F.col("street").alias("kept_street"))
    return per_place.join(kept_street, "coordinates", "left")


def latest_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored reports into a current-reports table keyed by report ID, keeping
    the latest delivered version; the merge is the same upsert the stream applies per batch."""
    raw = read_reports(spark, data_dir)
    m = LatestVersions(spark, f"{run_folder(spark, 'versions')}/tables", raw.schema)
    m.process(raw, 0)
    return m.read()


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning must drop, with the rules they fail and the missing columns."""
    required = sorted(REQUIRED_COLUMNS, key=RAW_NAMES.index)
    missing = F.filter(
        F.array(*[F.when(missing_value(raw, c), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    bad_time = ~(is_datetime_text("start_time") & is_datetime_text("end_time"))
    flagged = raw.withColumn("missing", missing).withColumn(
        "failures",
        F.filter(
            F.array(
                F.when(F.size("missing") > 0, F.lit("missing_required")),
                F.when(bad_time, F.lit("bad_time")),
            ),
            lambda x: x.isNotNull(),
        ),
    )
    return flagged.filter(F.size("failures") > 0).dropDuplicates(["report_id", "reported_at"])


def quarantine_invalid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports set aside for missing required values or unreadable times."""
    out = write_parquet(quarantine_rows(read_reports(spark, data_dir)), run_folder(spark, "quarantine"))
    return spark.read.parquet(out).select("report_id", "reported_at", "failures", "missing")


# ------------------------------------------------------------------------------ cross-check SQL

CLEAN_FACTS_SQL = with_ctes(FACT_CTES, "SELECT * FROM facts")
ACCIDENT_LOCATIONS_SQL = with_ctes(FACT_CTES, "SELECT * FROM locations")
JOINED_ACCIDENTS_SQL = with_ctes(FACT_CTES, "SELECT * FROM joined")

MOST_SEVERE_FACTS_SQL = with_ctes(
    SURVIVOR_CTES + """,
kept AS (
  SELECT *, CAST(start_lat AS VARCHAR) || ':' || CAST(start_lng AS VARCHAR) AS coordinates
  FROM timed
  QUALIFY row_number() OVER (PARTITION BY start_time, start_lat, start_lng
                             ORDER BY severity DESC, report_id) = 1
)""",
    f"SELECT {FACT_SELECT} FROM kept",
)

STAGE_COUNTS_SQL = with_ctes(
    FACT_CTES,
    """
SELECT 0 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM accident_reports) AS row_count
UNION ALL SELECT 1, 'latest_versions', (SELECT count(*) FROM latest)
UNION ALL SELECT 2, 'nulls_dropped', (SELECT count(*) FROM complete)
UNION ALL SELECT 3, 'times_valid', (SELECT count(*) FROM timed)
UNION ALL SELECT 4, 'deduplicated', (SELECT count(*) FROM kept)
UNION ALL SELECT 5, 'locations', (SELECT count(*) FROM locations)""",
)

DISTINCT_DUPLICATE_KEYS_SQL = with_ctes(
    SURVIVOR_CTES,
    """
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT severity, start_time, start_lat, start_lng FROM timed)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT severity, start_time, start_lat, start_lng FROM timed)) AS removed
FROM timed""",
)

CONFLICTING_SEVERITY_SQL = with_ctes(
    SURVIVOR_CTES,
    """
SELECT start_time, start_lat, start_lng, count(*) AS reports,
       list_sort(list_distinct(list(CAST(severity AS INTEGER)))) AS severities,
       list_sort(list(report_id)) AS report_ids
FROM timed GROUP BY start_time, start_lat, start_lng
HAVING count(DISTINCT severity) > 1""",
)

ADDRESS_CONFLICTS_SQL = with_ctes(
    FACT_CTES,
    """
SELECT k.coordinates, count(*) AS facts,
       list_sort(list_distinct(list(k.street))) AS streets,
       list_sort(list_distinct(list(k.city))) AS cities,
       any_value(l.street) AS kept_street
FROM kept k JOIN locations l USING (coordinates)
GROUP BY k.coordinates
HAVING count(DISTINCT k.street) > 1 OR count(DISTINCT k.city) > 1""",
)

_REQUIRED_IN_TABLE_ORDER = sorted(REQUIRED_COLUMNS, key=RAW_NAMES.index)
QUARANTINE_SQL = f"""
WITH flagged AS (
  SELECT DISTINCT report_id, reported_at,
    list_filter([{', '.join(f"CASE WHEN NOT {PRESENT_SQL(c)} THEN '{c}' END" for c in _REQUIRED_IN_TABLE_ORDER)}],
                lambda x: x IS NOT NULL) AS missing,
    NOT ({TIME_OK_SQL('start_time')} AND {TIME_OK_SQL('end_time')}) AS bad_time
  FROM accident_reports
)
SELECT report_id, reported_at,
  list_filter([CASE WHEN len(missing) > 0 THEN 'missing_required' END,
               CASE WHEN bad_time THEN 'bad_time' END], lambda x: x IS NOT NULL) AS failures,
  missing
FROM flagged WHERE len(missing) > 0 OR bad_time"""

