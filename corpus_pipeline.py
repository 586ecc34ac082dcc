"""Prepares a corpus of documents for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with their columns
unchanged; the last one adds each document's shard. ``run`` writes every stage's result to the
shared checkpoint folder and goes on from the written table.

Stages keep rows with nulls: a document without an ID is neither a near copy nor contaminated. A
null text has no language, so the first stage drops it. Rows that repeat an ID stay or go together.
An empty table stays empty. Further columns are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.llm.decontamination import find_benchmark_passages
from crashlake.llm.languages import UNDETERMINED, identify_language, learn_languages
from crashlake.llm.mixing import mix_sources
from crashlake.llm.sharding import place_documents
from crashlake.llm.similar_documents import similar_groups
from crashlake.llm.storage import store


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be made out."""
    language = identify_language(spark, learn_languages(docs), F.col("text"))
    return docs.where(language["lang"] != UNDETERMINED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ID of each group of near copies."""
    copies = similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their shares of the words."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("__mixed")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__mixed")))
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return place_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``data_dir``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, data_dir), folder, f"stage-{number}")
    return docs
