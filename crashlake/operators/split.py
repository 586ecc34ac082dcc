"""Repeatable train/test split and exact oversampling with replacement.

Both depend only on row keys and a seed, never on partitioning or row order, so a rerun on
a different cluster, or after losing executors, gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(key: Column | str, seed: int, salt: str) -> Column:
    """A value in [0, 1) from the first 32 bits of md5('<seed>:<salt>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def in_test_side(key: Column | str, test_fraction: float = 0.25, seed: int = 78) -> Column:
    """True for rows of the test side; a key keeps its side whatever other rows exist."""
    return unit_hash(key, seed, "split") < F.lit(test_fraction)


def number_within_groups(df: DataFrame, group: str, key: str, buckets: int = 256) -> DataFrame:
    """Add ``row_index``, 0..n-1 within each group in ``key`` order, without a task per group.

    Rows are spread over hash buckets of the key; each bucket is numbered by its own window
    and shifted by the sizes of the buckets before it, which come from a small count table.
    """
    b = df.withColumn("__bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    sizes = b.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    inner = Window.partitionBy(group, "__bucket").orderBy(key)
    numbered = b.withColumn("__inner", F.row_number().over(inner) - 1)
    return (
        numbered.join(offsets.select(group, "__bucket", "__offset"), [group, "__bucket"])
        .withColumn("row_index", (F.col("__offset") + F.col("__inner")).cast("long"))
        .drop("__bucket", "__inner", "__offset")
    )


def oversample(df: DataFrame, label: str, key: str, seed: int = 78, buckets: int = 1024, weight: str | None = None) -> DataFrame:
    """Grow every class to the size of the largest by uniform draws with replacement.

    Returns every input row with ``copy`` 0, plus for each smaller class exactly
    (largest - class size) drawn rows; an original drawn k times appears with copy 1..k.
    The class sizes (one number per class) are the only values brought to the driver. Rows
    are numbered within a fixed number of hash buckets, so a class keeps its draws whatever its
    size, and the copies of one original are numbered the same way, so neither a huge class nor a tiny class drawn
    many times is handled by a single task.

    With ``weight``, every input row is returned once instead, and the column of that name says how often it occurs among
    the grown rows. For learners that take weights this is the same training set with far fewer rows.
    """
    spark = df.sparkSession
    sizes = {r[0]: r[1] for r in df.groupBy(label).agg(F.count(F.lit(1))).collect()}
    if not sizes:
        return df.withColumn(weight or "copy", F.lit(0))
    largest = max(sizes.values())
    plan = [(c, n, largest - n) for c, n in sorted(sizes.items(), key=lambda x: (x[0] is None, x[0])) if largest > n]
    originals = df.withColumn("copy", F.lit(0))
    total = sum(e for _, _, e in plan)
    if total == 0:
        return df.withColumn(weight, F.lit(1)) if weight else originals
    # Draw j belongs to the class whose range of draw numbers contains it.
    draw = spark.range(total).withColumnRenamed("id", "draw_no")
    cls, size, start = None, None, 0
    for c, n, extra in plan:
        in_range = F.col("draw_no") < F.lit(start + extra)
        cls = F.when(in_range, F.lit(c)) if cls is None else cls.when(in_range, F.lit(c))
        size = F.when(in_range, F.lit(n)) if size is None else size.when(in_range, F.lit(n))
        start += extra
    label_type = df.schema[label].dataType
    draws = draw.select(
        "draw_no", cls.cast(label_type).alias(label), size.alias("__n")
    ).withColumn(
        "row_index",
        F.pmod(F.xxhash64(F.lit(seed), F.lit("oversample"), F.col("draw_no")), F.col("__n")).cast("long"),
    )
    if weight:
        # Classes that grow are numbered; the largest is left as it is.
        growing = F.coalesce(F.col(label).isin([c for c, _, _ in plan if c is not None]), F.lit(False))
        times = draws.groupBy(label, "row_index").agg(F.count("*").alias("__times"))
        drawn = number_within_groups(df.where(growing), label, key, buckets).join(times, [label, "row_index"], "left")
        grown = drawn.withColumn(weight, (F.coalesce("__times", F.lit(0)) + 1).cast("int")).select(*df.columns, weight)
        return grown.union(df.where(~growing).withColumn(weight, F.lit(1)))
    numbered = number_within_groups(df, label, key, buckets)
    drawn = numbered.join(draws.drop("__n"), [label, "row_index"]).drop("row_index")
    copies = number_within_groups(drawn, key, "draw_no", buckets)
    extras = copies.withColumn("copy", (F.col("row_index") + 1).cast("int")).drop("row_index", "draw_no")
    return originals.unionByName(extras.select(*originals.columns))
