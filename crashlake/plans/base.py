"""Shared inputs of the jobs, and the SQL that states the same inputs for cross-checking.

The ``*_CTES`` strings are DuckDB SQL over tables registered under their own names. Job
modules compose them into full statements that describe what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.config import run_folder
from crashlake.operators.cleaning import CleanedReports, build_locations, clean_reports, join_locations, to_facts
from crashlake.schema import HIGHWAY_KEYWORDS, KEPT_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS
from crashlake.sources.tables import read_reports, read_weather_categories
from pyspark.sql import types as T


def cleaned(spark: SparkSession, data_dir: str, most_severe: bool = False) -> CleanedReports:
    """All cleaning stages of the stored raw reports."""
    return clean_reports(read_reports(spark, data_dir), most_severe=most_severe)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir).facts


def facts_and_locations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Facts and locations derived from one written copy of the surviving reports.

    Both tables come from the same deduplicated rows; writing them once to the shared folder
    means the versioning and duplicate shuffles run once instead of once per table, and the
    rest of the job no longer depends on the raw scan.
    """
    kept = written_kept(spark, data_dir)
    return to_facts(kept), build_locations(kept)


def written_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports surviving all cleaning steps, written once and read back."""
    path = f"{run_folder(spark, 'kept')}/kept_reports"
    cleaned(spark, data_dir).kept.select(*KEPT_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def joined_facts(spark: SparkSession, data_dir: str, stored: tuple[str, str] | None = None) -> DataFrame:
    """Facts with the highway flag and timezone of their location row.

    ``stored`` names the paths of a fact and a location table to read instead of cleaning all reports.
    """
    f, loc = map(spark.read.parquet, stored) if stored else facts_and_locations(spark, data_dir)
    return join_locations(f, loc)


def weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_categories(spark, data_dir)


# ---------------------------------------------------------------- SQL statements of the inputs

_DOUBLES = {n for n, t in RAW_COLUMNS if isinstance(t, T.DoubleType)}


def _present(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))" if col in _DOUBLES else f"{col} IS NOT NULL"


def _time_ok(col: str) -> str:
    return (
        f"coalesce(regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?')"
        f" AND try_cast({col} AS TIMESTAMP) IS NOT NULL, false)"
    )


TIME_OK_SQL = _time_ok
PRESENT_SQL = _present

HIGHWAY_SQL = "CASE WHEN " + " OR ".join(
    f"contains(lower(street), '{k.lower()}')" for k in HIGHWAY_KEYWORDS
) + " THEN 'Y' ELSE 'N' END"

# Steps 1-4 of cleaning: latest version, fill, drop incomplete, drop unreadable times.
SURVIVOR_CTES = f"""
latest AS (
  SELECT * FROM accident_reports
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC) = 1
),
complete AS (
  SELECT * REPLACE (CASE WHEN precipitation_in IS NULL OR isnan(precipitation_in) THEN 0.0
                         ELSE precipitation_in END AS precipitation_in)
  FROM latest
  WHERE {' AND '.join(_present(c) for c in REQUIRED_COLUMNS if c != 'precipitation_in')}
),
timed AS (
  SELECT * FROM complete WHERE {_time_ok('start_time')} AND {_time_ok('end_time')}
)"""

# Step 5 (four-column key), the fact rows, the locations and the joined facts.
KEPT_CTES = SURVIVOR_CTES + """,
kept AS (
  SELECT *, CAST(start_lat AS VARCHAR) || ':' || CAST(start_lng AS VARCHAR) AS coordinates
  FROM timed
  QUALIFY row_number() OVER (PARTITION BY severity, start_time, start_lat, start_lng
                             ORDER BY report_id) = 1
)"""

FACT_SELECT = """
  report_id AS accident_id, CAST(severity AS INTEGER) AS severity,
  CAST(start_time AS TIMESTAMP) AS start_time, CAST(end_time AS TIMESTAMP) AS end_time,
  start_lat, start_lng, coordinates, distance_mi AS distance, side,
  temperature_f AS temperature, humidity_pct AS humidity, pressure_in AS pressure,
  visibility_mi AS visibility, wind_direction, wind_speed_mph AS wind_speed,
  precipitation_in AS precipitation, weather_condition, amenity, crossing, junction, railway,
  station, stop, traffic_signal, civil_twilight"""

LOCATION_SELECT = f"""
  coordinates, street, city, county, state, regexp_replace(zipcode, '(?s)-.*', '') AS zipcode,
  timezone, {HIGHWAY_SQL} AS highway"""

FACT_CTES = KEPT_CTES + f""",
facts AS (SELECT {FACT_SELECT} FROM kept),
locations AS (
  SELECT {LOCATION_SELECT} FROM kept
  QUALIFY row_number() OVER (PARTITION BY coordinates ORDER BY severity DESC, report_id) = 1
),
joined AS (
  SELECT f.*, l.highway, l.timezone FROM facts f JOIN locations l USING (coordinates)
)"""


def with_ctes(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}"
