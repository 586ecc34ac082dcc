"""Descriptive jobs over the cleaned facts: severity mixes, hotspots, time profiles, spreads.

All of them are one or two aggregations over the fact rows. Aggregates combine partially
inside each map task before the shuffle, so a busy place or a common label never sends its
raw rows to a single reducer; rankings run over the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.config import checkpoint_root, run_folder
from crashlake.functions import day_of_week, duration_seconds, id_number_divisible
from crashlake.operators.aggregates import approx_quantiles, exact_quantile, map_cell, number_rows, top_per_group, top_rows
from crashlake.operators.cleaning import join_locations
from crashlake.operators.features import attach_weather_category, flag_features
from crashlake.plans.base import FACT_CTES, facts, facts_and_locations, joined_facts, weather_lookup, with_ctes
from crashlake.sources.files import write_parquet



def _severe():
    return F.col("severity") >= 3


def _with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_weather_category(joined_facts(spark, data_dir), weather_lookup(spark, data_dir))


def _with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("duration_seconds", duration_seconds("start_time", "end_time"))


def _with_location(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    f, loc = facts_and_locations(spark, data_dir)
    return join_locations(f, loc, columns)


def severity_by_highway_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and mean duration per severity, highway flag and weather category."""
    return _with_category(spark, data_dir).groupBy("severity", "highway", "weather_category").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.avg(duration_seconds("start_time", "end_time")).alias("mean_duration_seconds"),
    )


def cell_counts(df: DataFrame) -> DataFrame:
    """Facts and severe facts per 0.1-degree map cell."""
    return df.groupBy(*map_cell("start_lat", "start_lng")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count(F.when(_severe(), 1)).alias("severe"),
    )


def _hotspot_order():
    return [F.col("accidents").desc(), F.col("cell_y").asc(), F.col("cell_x").asc()]


def hotspot_cells(df: DataFrame, k: int = 100) -> DataFrame:
    cells = cell_counts(df).withColumn("severe_share", F.col("severe") / F.col("accidents"))
    return top_rows(cells, k, _hotspot_order()).select(
        "cell_y", "cell_x", "accidents", "severe", "severe_share", "rank_no"
    )


def accident_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 map cells with most accidents, with their share of severe accidents."""
    return hotspot_cells(facts(spark, data_dir), 100)


def hotspot_conditions(spark: SparkSession, data_dir: str, hot: int = 20) -> DataFrame:
    """For the busiest cells: accidents and mean severity by weather category and start hour."""
    df = _with_category(spark, data_dir).select("*", *map_cell("start_lat", "start_lng"))
    cells = F.broadcast(hotspot_cells(df, hot).select("cell_y", "cell_x"))  # at most ``hot`` rows
    return (
        df.join(cells, ["cell_y", "cell_x"], "left_semi")
        .groupBy("cell_y", "cell_x", "weather_category", F.hour("start_time").alias("start_hour"))
        .agg(F.count(F.lit(1)).alias("accidents"), F.avg("severity").alias("mean_severity"))
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, their mean severity and the share of severe ones by weekday (Monday 0) and start hour.

    All 168 hours of the week have a row, also those without accidents.
    """
    key = ["start_day_of_week", "start_hour"]
    counts = (
        facts(spark, data_dir)
        .groupBy(day_of_week("start_time").cast("int").alias(key[0]), F.hour("start_time").alias(key[1]))
        .agg(
            F.count(F.lit(1)).alias("accidents"), F.avg("severity").alias("mean_severity"),
            F.avg(_severe().cast("double")).alias("severe_share"),
        )
    )
    week = spark.range(7 * 24).select((F.floor(F.col("id") / 24)).cast("int").alias(key[0]), (F.col("id") % 24).cast("int").alias(key[1]))
    return week.join(counts, key, "left").fillna(0, ["accidents"])


ROAD_FEATURES = ["amenity", "crossing", "junction", "railway", "station", "stop", "traffic_signal", "civil_twilight", "highway"]


def road_feature_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each road feature and its 0/1 value: accidents, mean severity, share of severity 4."""
    j = joined_facts(spark, data_dir)
    enc = j.select("severity", *[expr.alias(n) for n, expr in flag_features(j).items()])
    long = enc.unpivot("severity", ROAD_FEATURES, "feature", "value").filter(F.col("value").isNotNull())
    return long.groupBy("feature", F.col("value").cast("int").alias("value")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.avg("severity").alias("mean_severity"),
        F.avg((F.col("severity") == 4).cast("double")).alias("share_4"),
    )


def weather_category_severity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix within each weather category (null category is its own group)."""
    counts = _with_category(spark, data_dir).groupBy("weather_category", "severity").agg(
        F.count(F.lit(1)).alias("accidents")
    )
    total = F.sum("accidents").over(Window.partitionBy("weather_category"))
    return counts.withColumn("share", F.col("accidents") / total)


def monthly_accidents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and severe accidents per location state and month of start."""
    df = _with_location(spark, data_dir, ("state",))
    return df.groupBy("state", F.substring(F.col("start_time").cast("string"), 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("accidents"), F.count(F.when(_severe(), 1)).alias("severe")
    )


def duration_stats_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes, mean, population deviation and negative durations per severity."""
    d = _with_duration(facts(spark, data_dir))
    return d.groupBy("severity").agg(
        F.count(F.lit(1)).alias("facts"),
        F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.stddev_pop("duration_seconds").alias("std_seconds"),
        F.count(F.when(F.col("duration_seconds") < 0, 1)).alias("negative"),
    )


def top_streets_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` streets with most accidents in each state, ties by street text."""
    df = _with_location(spark, data_dir, ("street", "state"))
    counts = df.groupBy("state", "street").agg(F.count(F.lit(1)).alias("accidents"))
    return top_per_group(counts, ["state"], k, [F.col("accidents").desc(), F.col("street").asc()])


def weather_severity_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's chi-square test of independence between weather category and severity.

    Facts without a category are left out. The contingency counts are computed distributed by
    ``ChiSquareTest``; only the statistic reaches the driver.
    """
    pairs = _with_category(spark, data_dir).where("weather_category IS NOT NULL").select(
        F.col("weather_category").cast("double").alias("weather_level"), F.col("severity").cast("double").alias("label")
    )
    df = spark.read.parquet(write_parquet(pairs, f"{run_folder(spark, 'chi_square')}/pairs"))
    vec = VectorAssembler(inputCols=["weather_level"], outputCol="features").transform(df)
    res = ChiSquareTest.test(vec, "features", "label", flatten=True)
    return res.select(
        F.lit(df.count()).cast("long").alias("facts"),
        F.col("statistic").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").alias("p_value"),
    )


def automatic_weather_grouping(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Ten weather groups from the mean severity of training facts per label."""
    train = facts(spark, data_dir).filter(~id_number_divisible("accident_id", 4))
    per_label = train.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("facts"), F.avg("severity").alias("mean_severity")
    )
    ranked = number_rows(per_label, [F.col("mean_severity").asc(), F.col("weather_condition").asc()])
    group = F.floor(F.lit(groups) * (F.col("rank_no") - 1) / F.lit(ranked.count()))
    return ranked.select(*per_label.columns, F.col("rank_no").cast("int").alias("rank_no"), group.cast("int").alias("weather_group"))


def duration_fences(counts: DataFrame) -> DataFrame:
    """Quartiles and 1.5 IQR fences per severity, from ``times``, the facts of every distinct duration."""
    q = counts.groupBy("severity").agg(
        F.sum("times").alias("facts"),
        exact_quantile("duration_seconds", 0.25, F.col("times")).alias("q1"),
        exact_quantile("duration_seconds", 0.75, F.col("times")).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower", F.col("q1") - 1.5 * iqr).withColumn("upper", F.col("q3") + 1.5 * iqr)


def duration_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity: exact quartiles of duration, 1.5 IQR fences and the outlier count."""
    counts = _with_duration(facts(spark, data_dir)).groupBy("severity", "duration_seconds").agg(F.count("*").alias("times"))
    counts = spark.read.parquet(write_parquet(counts, f"{run_folder(spark, 'durations')}/counts"))
    fences = duration_fences(counts)
    inside = F.col("duration_seconds").between(F.col("lower"), F.col("upper"))
    outside = (
        counts.join(fences.select("severity", "lower", "upper"), "severity")
        .groupBy("severity").agg(F.sum(F.when(inside, 0).otherwise(F.col("times"))).alias("outliers"))
    )
    return fences.join(outside, "severity").select("severity", "facts", "q1", "q3", "lower", "upper", "outliers")


def remove_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose duration lies within their severity's 1.5 IQR fences (inclusive)."""
    d = _with_duration(facts(spark, data_dir)).select("accident_id", "severity", "duration_seconds")
    d = spark.read.parquet(write_parquet(d, f"{run_folder(spark, 'durations')}/facts"))
    counts = d.groupBy("severity", "duration_seconds").agg(F.count("*").alias("times"))
    fences = duration_fences(counts).select("severity", "lower", "upper")
    return d.join(fences, "severity").filter(
        F.col("duration_seconds").between(F.col("lower"), F.col("upper"))
    ).select("accident_id", "severity", "duration_seconds")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per severity, in one pass."""
    d = _with_duration(facts(spark, data_dir))
    q = approx_quantiles("duration_seconds", [0.5, 0.9, 0.99], 10_000)
    return d.groupBy("severity").agg(F.count(F.lit(1)).alias("facts"), q.alias("q")).select(
        "severity", "facts",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_locations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact accidents and an estimate (about 1% error) of distinct places per state."""
    df = _with_location(spark, data_dir, ("state",))
    return df.groupBy("state").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.approx_count_distinct("coordinates", rsd=0.01).alias("locations"),
    )


def cluster_accident_hotspots(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 78) -> DataFrame:
    """Spatial clusters of accident places by k-means, weighted by accidents per place.

    One row per cluster: its centre, the places and the accidents it holds. The places are stored once, so that
    reports are cleaned once and not again for every pass over them.
    """
    checkpoint_root(spark)  # sets the folder of checkpoints
    places = facts(spark, data_dir).groupBy("start_lat", "start_lng").agg(
        F.count(F.lit(1)).cast("double").alias("accidents")
    ).checkpoint()
    vec = VectorAssembler(inputCols=["start_lat", "start_lng"], outputCol="features").transform(places)
    model = KMeans(k=k, seed=seed, weightCol="accidents", maxIter=30, featuresCol="features").fit(vec)
    assigned = model.transform(vec)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, center_lat double, center_lng double",
    )
    sizes = assigned.groupBy(F.col("prediction").cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("locations"), F.sum("accidents").cast("long").alias("accidents")
    )
    return centres.join(sizes, "cluster_id").orderBy("cluster_id")


# ------------------------------------------------------------------------------ cross-check SQL

_DURATION = "CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 1e6"
_CELLS = "CAST(floor(start_lat * 10) AS INTEGER) AS cell_y, CAST(floor(start_lng * 10) AS INTEGER) AS cell_x"
CATEGORY_CTES = FACT_CTES + """,
categorized AS (
  SELECT j.*, CAST(w.category AS INTEGER) AS weather_category
  FROM joined j LEFT JOIN weather_categories w ON j.weather_condition = w.weather_condition
)"""

SEVERITY_BY_HIGHWAY_WEATHER_SQL = with_ctes(
    CATEGORY_CTES,
    f"""
SELECT severity, highway, weather_category, count(*) AS accidents,
       avg({_DURATION}) AS mean_duration_seconds
FROM categorized GROUP BY 1, 2, 3""",
)

_HOT_CELLS_CTE = """,
cells AS (
  SELECT {cells}, count(*) AS accidents, count(*) FILTER (WHERE severity >= 3) AS severe
  FROM facts GROUP BY 1, 2
),
ranked_cells AS (
  SELECT cell_y, cell_x, accidents, severe, severe / accidents AS severe_share,
         CAST(row_number() OVER (ORDER BY accidents DESC, cell_y, cell_x) AS INTEGER) AS rank_no
  FROM cells
)""".format(cells=_CELLS)

ACCIDENT_HOTSPOT_CELLS_SQL = with_ctes(FACT_CTES + _HOT_CELLS_CTE, "SELECT * FROM ranked_cells WHERE rank_no <= 100")

HOTSPOT_CONDITIONS_SQL = with_ctes(
    CATEGORY_CTES + _HOT_CELLS_CTE,
    f"""
SELECT c.cell_y, c.cell_x, c.weather_category, CAST(hour(c.start_time) AS INTEGER) AS start_hour,
       count(*) AS accidents, avg(c.severity) AS mean_severity
FROM (SELECT *, {_CELLS} FROM categorized) c
JOIN (SELECT cell_y, cell_x FROM ranked_cells WHERE rank_no <= 20) h USING (cell_y, cell_x)
GROUP BY 1, 2, 3, 4""",
)

WEEKDAY_HOUR_PROFILE_SQL = with_ctes(
    FACT_CTES,
    """
SELECT CAST(isodow(start_time) - 1 AS INTEGER) AS start_day_of_week,
       CAST(hour(start_time) AS INTEGER) AS start_hour, count(*) AS accidents,
       avg(severity) AS mean_severity, avg(CAST(severity >= 3 AS INTEGER)) AS severe_share
FROM facts GROUP BY 1, 2
UNION ALL
SELECT CAST(day AS INTEGER), CAST(hour AS INTEGER), 0, NULL, NULL FROM range(7) d(day), range(24) h(hour)
WHERE NOT EXISTS (FROM facts WHERE isodow(start_time) - 1 = day AND hour(start_time) = hour)""",
)

ROAD_FEATURE_SEVERITY_RATES_SQL = with_ctes(
    FACT_CTES + """,
encoded AS (
  SELECT severity,
    CAST(amenity AS INTEGER) AS amenity, CAST(crossing AS INTEGER) AS crossing,
    CAST(junction AS INTEGER) AS junction, CAST(railway AS INTEGER) AS railway,
    CAST(station AS INTEGER) AS station, CAST(stop AS INTEGER) AS stop,
    CAST(traffic_signal AS INTEGER) AS traffic_signal,
    CASE civil_twilight WHEN 'Night' THEN 1 WHEN 'Day' THEN 0 END AS civil_twilight,
    CASE highway WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS highway
  FROM joined
),
long AS (
  UNPIVOT encoded ON amenity, crossing, junction, railway, station, stop, traffic_signal,
                     civil_twilight, highway INTO NAME feature VALUE value
)""",
    """
SELECT feature, CAST(value AS INTEGER) AS value, count(*) AS accidents, avg(severity) AS mean_severity,
       avg(CASE WHEN severity = 4 THEN 1.0 ELSE 0.0 END) AS share_4
FROM long WHERE value IS NOT NULL GROUP BY 1, 2""",
)

WEATHER_CATEGORY_SEVERITY_SHARES_SQL = with_ctes(
    CATEGORY_CTES,
    """
SELECT weather_category, severity, count(*) AS accidents,
       count(*) / sum(count(*)) OVER (PARTITION BY weather_category) AS share
FROM categorized GROUP BY 1, 2""",
)

MONTHLY_ACCIDENTS_BY_STATE_SQL = with_ctes(
    FACT_CTES,
    """
SELECT l.state, strftime(f.start_time, '%Y-%m') AS month, count(*) AS accidents,
       count(*) FILTER (WHERE f.severity >= 3) AS severe
FROM facts f JOIN locations l USING (coordinates) GROUP BY 1, 2""",
)

DURATION_STATS_BY_SEVERITY_SQL = with_ctes(
    FACT_CTES,
    f"""
SELECT severity, count(*) AS facts, min(d) AS min_seconds, max(d) AS max_seconds,
       avg(d) AS mean_seconds, stddev_pop(d) AS std_seconds, count(*) FILTER (WHERE d < 0) AS negative
FROM (SELECT severity, {_DURATION} AS d FROM facts) GROUP BY 1""",
)

TOP_STREETS_BY_STATE_SQL = with_ctes(
    FACT_CTES,
    """
SELECT state, street, accidents, rank_no FROM (
  SELECT l.state, l.street, count(*) AS accidents,
         CAST(row_number() OVER (PARTITION BY l.state ORDER BY count(*) DESC, l.street) AS INTEGER) AS rank_no
  FROM facts f JOIN locations l USING (coordinates) GROUP BY 1, 2
) WHERE rank_no <= 5""",
)

AUTOMATIC_WEATHER_GROUPING_SQL = with_ctes(
    FACT_CTES,
    """
SELECT weather_condition, facts, mean_severity, rank_no,
       CAST(floor(10 * (rank_no - 1) / count(*) OVER ()) AS INTEGER) AS weather_group
FROM (
  SELECT weather_condition, count(*) AS facts, avg(severity) AS mean_severity,
         CAST(row_number() OVER (ORDER BY avg(severity), weather_condition) AS INTEGER) AS rank_no
  FROM facts WHERE CAST(substr(accident_id, 3) AS HUGEINT) % 4 <> 0
  GROUP BY weather_condition
)""",
)

_FENCES_CTE = FACT_CTES + f""",
durations AS (SELECT accident_id, severity, {_DURATION} AS duration_seconds FROM facts),
fences AS (
  SELECT severity, count(*) AS facts, quantile_cont(duration_seconds, 0.25) AS q1,
         quantile_cont(duration_seconds, 0.75) AS q3,
         quantile_cont(duration_seconds, 0.25) - 1.5 * (quantile_cont(duration_seconds, 0.75) - quantile_cont(duration_seconds, 0.25)) AS lower,
         quantile_cont(duration_seconds, 0.75) + 1.5 * (quantile_cont(duration_seconds, 0.75) - quantile_cont(duration_seconds, 0.25)) AS upper
  FROM durations GROUP BY severity
)"""

DURATION_OUTLIER_FENCES_SQL = with_ctes(
    _FENCES_CTE,
    """
SELECT f.severity, f.facts, f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE d.duration_seconds < f.lower OR d.duration_seconds > f.upper) AS outliers
FROM fences f JOIN durations d USING (severity)
GROUP BY f.severity, f.facts, f.q1, f.q3, f.lower, f.upper""",
)

REMOVE_DURATION_OUTLIERS_SQL = with_ctes(
    _FENCES_CTE,
    """
SELECT d.accident_id, d.severity, d.duration_seconds
FROM durations d JOIN fences f USING (severity)
WHERE d.duration_seconds BETWEEN f.lower AND f.upper""",
)
