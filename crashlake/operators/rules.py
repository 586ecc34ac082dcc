"""Rules of the kind "when these conditions meet, severe accidents are more likely"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.config import run_folder


def frequent_conditions(facts: DataFrame, conditions: str, target: str, most: int = 3, least_percent: int = 1) -> DataFrame:
    """All sets of up to ``most`` conditions that at least ``least_percent`` percent of the facts meet together.

    ``conditions`` is an array of different texts per fact, ``target`` a flag. Facts with the same conditions are
    counted together first. A set is only counted if each of its subsets is frequent, so there are never many: of
    facts with 13 conditions, for example, at most 28,600 sets of three. Returns ``rule``, ``facts`` and ``hits``.
    """
    spark, folder = facts.sparkSession, run_folder(facts.sparkSession, "rules")

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    groups = write("groups", facts.groupBy(F.array_sort(conditions).alias("all")).agg(
        F.count("*").alias("facts"), F.count_if(target).alias("hits")
    ))
    total = groups.agg(F.sum("facts")).first()[0] or 0
    rows, found, smaller = groups.withColumn("rule", F.array().cast("array<string>")), [], None
    for size in range(1, most + 1):
        rows = rows.withColumn("next", F.explode(F.filter("all", lambda x: x > F.coalesce(F.try_element_at("rule", F.lit(-1)), F.lit("")))))
        rows = rows.withColumn("rule", F.concat("rule", F.array("next"))).drop("next")
        for left_out in range(1, size):  # without its last condition the set is known to be frequent
            subset = F.concat(F.slice("rule", 1, left_out - 1), F.slice("rule", left_out + 1, size))
            rows = rows.join(smaller, subset == smaller["part"], "left_semi")
        counts = rows.groupBy("rule").agg(F.sum("facts").alias("facts"), F.sum("hits").alias("hits"))
        found.append(write(f"sets-{size}", counts.where(F.col("facts") * 100 >= total * least_percent)))
        smaller = F.broadcast(found[-1].select(F.col("rule").alias("part")))
        rows = rows.join(smaller, F.col("rule") == smaller["part"], "left_semi")
    every = found[0]
    for sets in found[1:]:
        every = every.unionByName(sets)
    return every
