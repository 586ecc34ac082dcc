"""Extract and load jobs: delivered CSV lines to raw rows and facts, delimited exports for
bulk loading, and an all-or-nothing load of the cleaned tables into a table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.config import run_folder
from crashlake.operators.cleaning import DUPLICATE_KEY, build_locations, clean_reports, keep_first, to_facts
from crashlake.plans.base import FACT_CTES, FACT_SELECT, PRESENT_SQL, TIME_OK_SQL, with_ctes
from crashlake.plans.cleaning import run_cleaning
from crashlake.schema import CSV_HEADER, FACT_COLUMNS, KEPT_COLUMNS, LOCATION_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS
from crashlake.sources.csv_lines import parse_report_lines
from crashlake.sources.files import read_delimited, write_delimited, write_parquet
from crashlake.sources.store import TableStore
from crashlake.sources.tables import read_reports, read_table


def parse_delivered_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parsed rows of the stored report lines; skipped-line counts per file go to ``out_dir``."""
    rows, skipped = parse_report_lines(read_table(spark, data_dir, "report_lines"))
    write_parquet(skipped, f"{out_dir}/skipped_lines")
    return rows


def parse_report_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw rows of every kept data line of the delivered CSV files."""
    return parse_delivered_lines(spark, data_dir, run_folder(spark, "parse"))


def clean_delivered_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean delivered CSV files into fact rows (and their location table).

    Lines carry no arrival time, so there is no versioning step; duplicate ties between
    lines of one report ID go to the lowest file name, then line number.
    """
    folder = run_folder(spark, "csv_clean")
    rows = parse_delivered_lines(spark, data_dir, folder)
    run = run_cleaning(spark, rows, folder, versioned=False, order_by=(F.col("file_name").asc(), F.col("line_no").asc()))
    return spark.read.parquet(run.facts_path)


def backfill_files(spark: SparkSession, lines: DataFrame, facts_path: str, locations_path: str, out_dir: str) -> DataFrame:
    """Add the accidents of older CSV files to the stored facts, and return those that were added.

    A fact is new if neither its ID nor its severity, start and place are stored. Its location is stored first and only
    if it is missing, so a run after a stop completes what is left, and a run after the end adds nothing.
    Skipped lines per file go to ``out_dir``.
    """
    rows, skipped = parse_report_lines(lines)
    write_parquet(skipped, f"{out_dir}/skipped_lines")
    rows = keep_first(rows.where("report_id is not null"), ["report_id"], [F.col("file_name").asc(), F.col("line_no").asc()])
    kept = spark.read.parquet(write_parquet(clean_reports(rows, versioned=False).kept.select(*KEPT_COLUMNS), f"{out_dir}/kept_reports"))
    stored = spark.read.parquet(facts_path)
    new = to_facts(kept).join(stored.select("accident_id"), "accident_id", "left_anti").join(stored.select(*DUPLICATE_KEY), DUPLICATE_KEY, "left_anti")
    new = spark.read.parquet(write_parquet(new.select(*FACT_COLUMNS), f"{out_dir}/new_facts"))
    places = build_locations(kept.join(new.select(F.col("accident_id").alias("report_id")), "report_id", "left_semi"))
    missing = places.join(spark.read.parquet(locations_path).select("coordinates"), "coordinates", "left_anti")
    write_parquet(spark.read.parquet(write_parquet(missing, f"{out_dir}/new_locations")), locations_path, "append")
    write_parquet(new, facts_path, "append")
    return new


def backfill_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the archive files that the cleaned reports do not hold yet; they are added to the stored tables."""
    folder = run_folder(spark, "backfill")
    run = run_cleaning(spark, read_reports(spark, data_dir), f"{folder}/cleaned")
    return backfill_files(spark, read_table(spark, data_dir, "archive_lines"), run.facts_path, run.locations_path, folder)


def _fact_schema() -> T.StructType:
    types = {
        "severity": T.IntegerType(), "start_time": T.TimestampNTZType(), "end_time": T.TimestampNTZType(),
        "coordinates": T.StringType(), "accident_id": T.StringType(),
    }
    raw = dict(RAW_COLUMNS)
    src = {"distance": "distance_mi", "temperature": "temperature_f", "humidity": "humidity_pct",
           "pressure": "pressure_in", "visibility": "visibility_mi", "wind_speed": "wind_speed_mph",
           "precipitation": "precipitation_in"}
    return T.StructType([T.StructField(c, types.get(c) or raw[src.get(c, c)], True) for c in FACT_COLUMNS])


def stage_delimited_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts and locations as pipe-separated files with a header, key first, and
    check the files by reading them back: one row per table with rows written and read."""
    folder = run_folder(spark, "exports")
    c = clean_reports(read_reports(spark, data_dir))
    kept = spark.read.parquet(write_parquet(c.kept, f"{folder}/kept_reports"))

    out = []
    loc_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in LOCATION_COLUMNS])
    for name, df, key, schema in [
        ("accident_location", build_locations(kept), "coordinates", loc_schema),
        ("accidents", to_facts(kept), "accident_id", _fact_schema()),
    ]:
        path = write_delimited(df, f"{folder}/{name}", sep="|", key=key)
        back = read_delimited(spark, path, schema, sep="|")
        out.append((name, df.count(), back.count()))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint")


def load_accident_database(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load locations, then facts, into a table store; each table is published atomically,
    and a rerun with the same ``root`` publishes a new version of each. Returns the row count each table holds."""
    folder = run_folder(spark, "store")
    run = run_cleaning(spark, read_reports(spark, data_dir), f"{folder}/cleaned")
    store = TableStore(spark, root or f"{folder}/tables")
    store.load("accident_location", spark.read.parquet(run.locations_path))
    store.load("accidents", spark.read.parquet(run.facts_path))
    rows = [(t, store.read(t).count()) for t in ("accident_location", "accidents")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ------------------------------------------------------------------------------ cross-check SQL

_SPLIT = "regexp_extract_all(line, '(\"(?:[^\"]|\"\")*\"|[^,\"]*)(,|$)', 1)"
_FIELDS = f"CASE WHEN suffix(line, ',') THEN {_SPLIT} ELSE {_SPLIT}[1:len({_SPLIT}) - 1] END"
_UNQUOTE = "CASE WHEN len(v) >= 2 AND prefix(v, '\"') AND suffix(v, '\"') THEN replace(v[2:len(v) - 1], '\"\"', '\"') ELSE v END"


def _typed_sql(i: int, header: str, dtype: T.DataType) -> str:
    v = f"f[list_position(h, '{header}')]"
    txt = f"CASE WHEN {v} IN ('', 'N/A', 'NA', 'NaN') THEN NULL ELSE {v} END"
    if isinstance(dtype, T.DoubleType):
        return f"TRY_CAST({txt} AS DOUBLE)"
    if isinstance(dtype, T.BooleanType):
        return f"CASE {txt} WHEN 'True' THEN true WHEN 'False' THEN false END"
    return txt


def _parsed_lines(table: str) -> str:
    """Typed rows of every kept line. A header without an ID column names it after the file, in first place."""
    typed = [f"{_typed_sql(i, hn, t)} AS {n}" for i, ((n, t), hn) in enumerate(zip(RAW_COLUMNS, CSV_HEADER))]
    return f"""
split AS (
  SELECT file_name, line_no, line, list_transform({_FIELDS}, lambda v: {_UNQUOTE}) AS f
  FROM {table}
),
headers AS (
  SELECT file_name, CASE WHEN list_contains(f, 'ID') THEN f ELSE list_prepend('ID', f[2:]) END AS h FROM split WHERE line_no = 1
),
parsed AS (
  SELECT s.file_name, s.line_no,
    {', '.join(typed)}
  FROM split s JOIN headers USING (file_name)
  WHERE s.line_no > 1 AND trim(s.line) <> '' AND len(s.f) <= len(h)
)"""

PARSED_LINES_CTES = _parsed_lines("report_lines")

PARSE_REPORT_CSV_LINES_SQL = with_ctes(PARSED_LINES_CTES, "SELECT * FROM parsed")

_CLEANED_LINES = f""",
complete AS (
  SELECT * REPLACE (CASE WHEN precipitation_in IS NULL OR isnan(precipitation_in) THEN 0.0
                         ELSE precipitation_in END AS precipitation_in)
  FROM parsed
  WHERE {' AND '.join(PRESENT_SQL(c) for c in REQUIRED_COLUMNS)}
),
timed AS (SELECT * FROM complete WHERE {TIME_OK_SQL('start_time')} AND {TIME_OK_SQL('end_time')}),
kept AS (
  SELECT *, CAST(start_lat AS VARCHAR) || ':' || CAST(start_lng AS VARCHAR) AS coordinates
  FROM timed
  QUALIFY row_number() OVER (PARTITION BY severity, start_time, start_lat, start_lng
                             ORDER BY report_id, file_name, line_no) = 1
)"""

CLEAN_DELIVERED_CSV_REPORTS_SQL = with_ctes(PARSED_LINES_CTES + _CLEANED_LINES, f"SELECT {FACT_SELECT} FROM kept")

_FIRST_PARSED = """,
first_lines AS (
  SELECT * FROM parsed WHERE report_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY file_name, line_no) = 1
)"""

BACKFILL_ARCHIVE_FILES_SQL = f"""
SELECT a.* FROM ({with_ctes(_parsed_lines("archive_lines") + _FIRST_PARSED + _CLEANED_LINES.replace("FROM parsed", "FROM first_lines"), f"SELECT {FACT_SELECT} FROM kept")}) a
ANTI JOIN ({with_ctes(FACT_CTES, "SELECT * FROM facts")}) f ON a.accident_id = f.accident_id
ANTI JOIN ({with_ctes(FACT_CTES, "SELECT * FROM facts")}) g
  ON a.severity = g.severity AND a.start_time = g.start_time AND a.start_lat = g.start_lat AND a.start_lng = g.start_lng"""

LOAD_ACCIDENT_DATABASE_SQL = with_ctes(
    FACT_CTES,
    """
SELECT 'accident_location' AS table_name, (SELECT count(*) FROM locations) AS row_count
UNION ALL SELECT 'accidents', (SELECT count(*) FROM facts)""",
)
