"""CSV line parsing, delimited round trips and the all-or-nothing table store."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlake.schema import CSV_HEADER, RAW_NAMES
from crashlake.sources.csv_lines import parse_report_lines
from crashlake.sources.files import read_delimited, write_delimited
from crashlake.sources.store import TableStore

HEADER = ",".join(CSV_HEADER)


def line(**fields):
    values = {n: "" for n in RAW_NAMES}
    values.update({"report_id": "A-1", "severity": "2.0", "amenity": "False", "street": "Main St"})
    values.update(fields)
    return ",".join(values[n] for n in RAW_NAMES)


def test_parse_rules(spark):
    # made-up delivered file: quoted commas and quotes, null tokens, short, long and blank lines
    lines = [
        HEADER,
        line(report_id="A-1", description='"Crash, two cars ""blocked"""', weather_condition="N/A Sky Report",
             temperature_f="NaN", street=" Main St "),
        line(report_id="A-2", tmc="N/A", wind_chill_f="NA", amenity="True", bump="yes", number="abc"),
        "A-3,feed,1.0",
        line(report_id="A-4") + ",extra",
        "",
        "   ",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    rows, skipped = parse_report_lines(df)
    got = {r["report_id"]: r for r in rows.collect()}
    assert set(got) == {"A-1", "A-2", "A-3"}
    assert got["A-1"]["description"] == 'Crash, two cars "blocked"'
    assert got["A-1"]["weather_condition"] == "N/A Sky Report"
    assert got["A-1"]["temperature_f"] is None and got["A-1"]["street"] == " Main St "
    assert got["A-2"]["tmc"] is None and got["A-2"]["amenity"] is True and got["A-2"]["bump"] is None
    assert got["A-2"]["number"] is None
    assert got["A-3"]["tmc"] == 1.0 and got["A-3"]["severity"] is None and got["A-3"]["street"] is None
    s = skipped.first()
    assert (s["blank_lines"], s["long_lines"]) == (2, 1)


def test_header_order_decides_field_names(spark):
    header = "Severity,ID," + ",".join(h for h in CSV_HEADER if h not in ("ID", "Severity"))
    names = ["severity", "report_id"] + [n for n in RAW_NAMES if n not in ("report_id", "severity")]
    values = {n: "" for n in RAW_NAMES}
    values.update({"report_id": "A-7", "severity": "3.0"})
    df = spark.createDataFrame([("g.csv", 1, header), ("g.csv", 2, ",".join(values[n] for n in names))],
                               "file_name string, line_no long, line string")
    r = parse_report_lines(df)[0].first()
    assert (r["report_id"], r["severity"]) == ("A-7", 3.0)


def test_delimited_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame(
        [("k1", " padded ", 'say "hi"', "a|b"), ("k2", None, "", "x")], "key string, a string, b string, c string"
    )
    path = write_delimited(df.select("a", "b", "c", "key"), str(tmp_path / "out"), sep="|", key="key")
    back = read_delimited(spark, path, df.schema, sep="|")
    assert back.columns == ["key", "a", "b", "c"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("k1", " padded ", 'say "hi"', "a|b"), ("k2", None, "", "x")], key=str)


def test_table_store_reload_never_doubles(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.range(100).withColumn("v", F.col("id") * 2)
    store.load("t", df)
    store.load("t", df)
    assert store.read("t").count() == 100
    assert store.read("t").exceptAll(df).count() == 0


def test_scanning_files_equals_parsing_stored_lines(spark, data_root, tmp_path):
    import gzip
    import os

    from crashlake.sources.tables import read_table

    lines = read_table(spark, os.path.join(data_root, "odd"), "report_lines")
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, rows in by_file.items():
        with gzip.open(tmp_path / f"{name}.gz", "wt", encoding="utf-8", newline="") as out:
            out.write("\n".join(rows) + "\n")
    from crashlake.sources.csv_lines import scan_csv_files

    scanned, _ = scan_csv_files(spark, str(tmp_path / "*.gz"))
    stored, _ = parse_report_lines(lines)
    base = F.regexp_replace(F.element_at(F.split("file_name", "/"), -1), r"\.gz$", "")
    scanned = scanned.withColumn("file_name", base)
    assert scanned.exceptAll(stored).count() == 0 and stored.exceptAll(scanned).count() == 0


def test_lookup_csv_with_blank_index_header(spark, tmp_path):
    from crashlake.sources.files import read_lookup_csv

    path = tmp_path / "cats.csv"
    path.write_text(",unique_values,counts,category\n0,Clear,10,0\n1,Light Rain,5,4\n2,Fair Skies ,1,1\n")
    got = sorted(tuple(r) for r in read_lookup_csv(spark, str(path)).collect())
    assert got == [("Clear", 0), ("Fair Skies ", 1), ("Light Rain", 4)]


def test_first_column_is_the_id_under_any_other_name(spark):
    from crashlake.sources.csv_lines import parse_report_lines

    lines = [("a", 1, "Accidents_2019,Severity"), ("a", 2, "A-1,3"), ("b", 1, "Severity,Source"), ("b", 2, "2,MapQuest")]
    rows, _ = parse_report_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert {(r.report_id, r.severity) for r in rows.collect()} == {("A-1", 3.0), (None, 2.0)}


def test_ordered_csv_keeps_its_order(spark, tmp_path):
    from crashlake.sources.files import write_ordered_csv

    counts = spark.range(300).selectExpr("concat('label ', id) AS unique_values", "id % 7 AS counts").repartition(9)
    write_ordered_csv(counts, str(tmp_path / "labels"), [counts["counts"].desc(), counts["unique_values"].asc()])
    (file,) = (tmp_path / "labels").glob("*.csv")
    header, *found = file.read_text().splitlines()
    assert header == "unique_values,counts"
    assert found == [f"label {i},{i % 7}" for i in sorted(range(300), key=lambda i: (-(i % 7), f"label {i}"))]
