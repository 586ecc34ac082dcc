"""Tests for a relation between features and a class: chi-square for levels, analysis of variance for numbers.

Both need one pass over the rows, which is aggregated per class before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT = "feature string, test string, facts long, statistic double, dof long, dof_within long, p_value double, significant boolean"
TINY = 1e-9  # smaller p-values are given as 0


def _upper_tail(spark: SparkSession, statistic: float, dof: int, dof_within: int | None) -> float:
    """The chance of a statistic at least this large, of the chi-square or (with ``dof_within``) the F distribution."""
    known = spark.sparkContext._jvm.org.apache.commons.math3.distribution
    if dof_within is None:
        chance = 1 - known.ChiSquaredDistribution(float(dof)).cumulativeProbability(statistic)
    else:  # the reciprocal has the F distribution with both degrees swapped
        chance = known.FDistribution(float(dof_within), float(dof)).cumulativeProbability(1 / statistic) if statistic else 1.0
    return chance if chance >= TINY else 0.0


def _result(spark: SparkSession, feature: str, test: str, facts: int, statistic: float, dof: int, dof_within: int | None) -> tuple:
    chance = _upper_tail(spark, statistic, dof, dof_within) if statistic else 1.0
    return feature, test, facts, statistic, dof, dof_within, chance, chance < 0.05


def chi_square_tests(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson's test of independence for every feature, over the rows where it is given. Text is compared exactly."""
    spark = rows.sparkSession
    levels = rows.select(label, *(F.col(x).cast("string").alias(x) for x in features)).unpivot(label, features, "feature", "level")
    cells = levels.where(F.col("level").isNotNull() & F.col(label).isNotNull()).groupBy("feature", "level", label).agg(F.count("*").alias("n"))
    by_class = cells.groupBy("feature", label).agg(F.sum("n").alias("class_n"))
    totals = by_class.groupBy("feature").agg(F.sum("class_n").alias("total"), F.count("*").alias("classes"))
    by_level = cells.groupBy("feature", "level").agg(F.sum("n").alias("level_n"))
    joined = cells.join(by_class, ["feature", label]).join(totals, "feature").join(by_level, ["feature", "level"])
    expected = F.col("level_n") * F.col("class_n") / F.col("total")
    # Classes that a level never meets add their expected number, which is what the others leave of the level.
    level_sum = F.sum((F.col("n") - expected) ** 2 / expected) + F.greatest(F.lit(0.0), F.first("level_n") - F.sum(expected))
    per_level = joined.groupBy("feature", "level", "total", "classes").agg(level_sum.alias("part"))
    found = {x.feature: x for x in per_level.groupBy("feature", "total", "classes").agg(F.sum("part").alias("statistic"), F.count("*").alias("levels")).collect()}
    results = []
    for name in features:
        x = found.get(name)
        dof = (x.levels - 1) * (x.classes - 1) if x else 0
        results.append(_result(spark, name, "chi_square", x.total if x else 0, x.statistic if dof else 0.0, dof, None))
    return spark.createDataFrame(results, RESULT)


def variance_tests(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """One-way analysis of variance for every feature, over the rows where it is given."""
    spark = rows.sparkSession

    def moments(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("variance")).alias(name)

    classes = rows.where(F.col(label).isNotNull()).groupBy(label).agg(*(moments(x) for x in features)).collect()
    results = []
    for name in features:
        groups = [x[name] for x in classes if x[name].n]
        facts = sum(x.n for x in groups)
        mean = sum(x.n * x.mean for x in groups) / facts if facts else 0.0
        between = sum(x.n * (x.mean - mean) ** 2 for x in groups)
        within = sum(x.n * x.variance for x in groups)
        dof, dof_within = max(0, len(groups) - 1), facts - len(groups)
        differs = dof > 0 and dof_within > 0 and between + within > 0
        statistic = (between / dof / (within / dof_within) if within else float("inf")) if differs else 0.0
        results.append(_result(spark, name, "anova", facts, statistic, dof, dof_within))
    return spark.createDataFrame(results, RESULT)
