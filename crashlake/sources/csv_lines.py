"""Delivered CSV files, stored one physical line per row, parsed into typed raw reports.

The extract rule: line 1 of each file is its header; blank lines and lines with more fields
than the header are skipped; shorter lines are kept with the missing trailing fields null.
Fields may be double-quoted with "" for a quote inside. Empty fields and the tokens N/A, NA
and NaN are null; numbers become doubles and True/False booleans, any other text in those
columns is null; times stay text.

Parsing runs in the JVM CSV parser (``from_csv``), one line at a time and fully parallel.
Fields are matched to names through each file's own header, so files may order columns
differently. A file without an ``ID`` column may name its first column anything else (some
exports name it after the file); that column is then the ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.schema import CSV_HEADER, CSV_NULL_TOKENS, RAW_COLUMNS

MAX_FIELDS = len(CSV_HEADER)
_FIELDS = [f"f{i}" for i in range(MAX_FIELDS)]
_FIELD_SCHEMA = ", ".join(f"{f} string" for f in _FIELDS)
_CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside quoted fields."""
    # Unrolled, possessive form: no backtracking stack grows with the length of a field.
    unquoted = F.regexp_replace(line, r'"[^"]*+(?:""[^"]*+)*+"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def split_fields(df: DataFrame, line: str, out: str) -> DataFrame:
    """Add ``out``: the first fields of ``line`` as an array of text (missing ones null).

    The line is parsed once into a struct in its own projection; the array is built from
    that struct, so the parser never runs once per field.
    """
    parsed = df.withColumn("__csv", F.from_csv(F.col(line), _FIELD_SCHEMA, _CSV_OPTIONS))
    return parsed.withColumn(out, F.array(*[F.col("__csv")[f] for f in _FIELDS])).drop("__csv")


def is_blank(line: Column) -> Column:
    return F.trim(line) == F.lit("")


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return text.try_cast("double")
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))
    return text


def parse_report_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of every kept data line, and the number of skipped lines per file.

    ``lines`` has file_name, line_no and line. Returns (rows keyed by file_name and line_no,
    skipped counts with file_name, blank_lines, long_lines).
    """
    # Position of every expected column in this file's header (0 when absent).
    id_at, *others = [F.array_position("header", F.lit(h)).cast("int") for h in CSV_HEADER]
    other_name = ~F.coalesce(F.get("header", F.lit(0)), F.lit("")).isin(*CSV_HEADER)
    headers = split_fields(lines.filter(F.col("line_no") == 1), "line", "header").select(
        "file_name", F.array(F.when((id_at == 0) & other_name, 1).otherwise(id_at), *others).alias("pos"),
        field_count(F.col("line")).alias("columns"),
    )
    data = lines.filter(F.col("line_no") > 1).join(headers, "file_name").select(
        "file_name", "line_no", "line", "pos", is_blank(F.col("line")).alias("blank"),
        (field_count(F.col("line")) > F.col("columns")).alias("long"),
    )
    skipped = data.groupBy("file_name").agg(
        F.count_if("blank").alias("blank_lines"), F.count_if(~F.col("blank") & F.col("long")).alias("long_lines")
    )
    with_header = split_fields(data.filter(~F.col("blank") & ~F.col("long")), "line", "values").select(
        "file_name", "line_no", "pos",
        F.transform("values", lambda v: F.when(~v.isin(*CSV_NULL_TOKENS) & (v != F.lit("")), v)).alias("values"),
    )
    cols = []
    for i, (name, dtype) in enumerate(RAW_COLUMNS):
        pos = F.col("pos")[i]
        text = F.when(pos > 0, F.try_element_at(F.col("values"), F.greatest(pos, F.lit(1))))
        cols.append(_typed(text, dtype).alias(name))
    return with_header.select("file_name", "line_no", *cols), skipped


def scan_csv_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Delivered CSV files (plain or gzip) read as text and parsed like stored report lines.

    Lines are numbered within each file without sorting a whole file in one task: each input
    split is numbered on its own (lines keep their order inside a split), and shifted by the
    line counts of the earlier splits of the same file, from a table of one row per split.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"),
    )
    splits = text.groupBy("file_name", "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    inner = Window.partitionBy("file_name", "__block").orderBy("__pos")
    lines = (
        text.withColumn("__inner", F.row_number().over(inner))
        .join(offsets, ["file_name", "__block"])
        .select("file_name", (F.col("__offset") + F.col("__inner")).cast("long").alias("line_no"), "line")
    )
    return parse_report_lines(lines)
